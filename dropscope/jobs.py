"""Runnable jobs: each takes a session and the folder holding the record
tables (``<folder>/<table>.parquet``) and returns the job's result DataFrame.

Jobs that persist something (the training table, a model, a CSV hand-off)
write below the shared work folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropscope.operators.metrics import (
    classification_report, confusion_matrix, precision_recall_at)
from dropscope.operators.tree_contributions import saved_trees
from dropscope.plans import enrolments as enr
from dropscope.plans import features as feat
from dropscope.plans import landed, linkage
from dropscope.plans import model as mdl
from dropscope.plans import next_term as nxt
from dropscope.plans import reports as rep
from dropscope.plans import sections as sec
from dropscope.plans import status as st
from dropscope.plans import student_store as store
from dropscope.plans import students as stu
from dropscope.plans import timeline as tl
from dropscope.session import job_dir, run_dir
from dropscope.sources import csv_io, landing
from dropscope.sources.bucket_table import BucketTable
from dropscope.sources.tables import Records, read_table, stored


def _records(spark: SparkSession, folder: str) -> Records:
    return Records.load(spark, folder)


def _folder_key(folder: str) -> str:
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


# --- landed CSV files -------------------------------------------------------

def _ingest(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Write the aligned table of one kind of landed files, and next to it the
    files that were skipped; returns the aligned table as written."""
    files = read_table(spark, folder, "landing_files")
    path = run_dir(spark, "landing", _folder_key(folder), kind)
    aligned = landing.ingest_folder(files, kind)
    aligned.write.parquet(path + "/aligned")
    landing.rejected_files(files.where(F.col("folder") == kind)).write.parquet(path + "/rejected")
    return spark.read.schema(aligned.schema).parquet(path + "/aligned")


def landing_students_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "dados_pessoais_discentes")


def landing_enrolments_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "matriculas")


def landing_status_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "situacao_discentes")


def landing_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    return landing.rejected_files(read_table(spark, folder, "landing_files"))


def landing_header_variants(spark: SparkSession, folder: str) -> DataFrame:
    return landing.header_variants(read_table(spark, folder, "landing_files"))


# --- student extracts -------------------------------------------------------

def _student_store(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table of students, with the extracts merged that it lacks."""
    records = _records(spark, folder).student_records
    table = BucketTable(spark, job_dir(spark, "students", _folder_key(folder)), "id_discente")
    store.merge_extracts(table, records)
    students = table.read()
    return store.empty_students(records) if students is None else students


def current_students(spark: SparkSession, folder: str) -> DataFrame:
    return store.current_students(_student_store(spark, folder))


def student_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return stu.student_cohort(_records(spark, folder).student_records)


def dropout_label(spark: SparkSession, folder: str) -> DataFrame:
    return stu.dropout_label(_records(spark, folder).student_records)


def student_status_versions(spark: SparkSession, folder: str) -> DataFrame:
    return store.status_versions(_student_store(spark, folder))


def student_extract_changes(spark: SparkSession, folder: str) -> DataFrame:
    return stu.student_extract_changes(_records(spark, folder).student_records)


# --- enrolment rows ---------------------------------------------------------

def cohort_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return enr.cohort_enrolments(r.enrolment_rows, r.student_records)


def enrolment_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean and the quarantine table, and count what is in quarantine."""
    r = _records(spark, folder)
    path = run_dir(spark, "enrolments", _folder_key(folder))
    enr.split_enrolments(r.enrolment_rows, r.student_records, path)
    return enr.enrolment_quarantine(spark.read.parquet(path).where(~F.col("valid")))


def orphan_enrolments_by_file(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return enr.orphan_enrolments_by_file(r.enrolment_rows, r.student_records)


def grade_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    return enr.grade_text_audit(_records(spark, folder).enrolment_rows)


def section_outcome_stats(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return sec.section_outcome_stats(r.enrolment_rows, r.sections)


def component_failure_top20(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return sec.component_failure_top20(r.enrolment_rows, r.sections)


def heavy_hitter_sections(spark: SparkSession, folder: str) -> DataFrame:
    return sec.heavy_hitter_sections(_records(spark, folder).enrolment_rows)


def section_capacity_use(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return sec.section_capacity_use(r.sections, r.enrolment_rows)


def approx_students_per_section(spark: SparkSession, folder: str) -> DataFrame:
    return sec.approx_students_per_section(_records(spark, folder).enrolment_rows)


def approx_grade_quantiles_by_course(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return sec.approx_grade_quantiles_by_course(r.enrolment_rows, r.sections)


def grade_histogram_by_component(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return sec.grade_histogram_by_component(r.enrolment_rows, r.sections)


def absence_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    return sec.absence_by_outcome(_records(spark, folder).enrolment_rows)


def outcome_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sec.outcome_category_counts(_records(spark, folder).enrolment_rows)


def term_outcome_trend(spark: SparkSession, folder: str) -> DataFrame:
    return sec.term_outcome_trend(_records(spark, folder).enrolment_rows)


def co_enrolled_component_pairs(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return sec.co_enrolled_component_pairs(r.enrolment_rows, r.sections)


def retake_pass_rate(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    rows = enr.cohort_enrolment_rows(r.enrolment_rows, r.student_records)
    return sec.retake_pass_rate(rows, r.sections)


def student_term_history(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return rep.student_term_history(enr.cohort_enrolment_rows(r.enrolment_rows,
                                                              r.student_records))


def longest_failure_streak(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return rep.longest_failure_streak(enr.cohort_enrolment_rows(r.enrolment_rows,
                                                                r.student_records))


def retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return rep.retention_matrix(stu.student_cohort(r.student_records),
                                enr.cohort_enrolment_rows(r.enrolment_rows, r.student_records))


# --- status changes ---------------------------------------------------------

def status_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    return st.status_date_parse(_records(spark, folder).status_changes)


def cohort_status_history(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return st.cohort_status_history(r.status_changes, r.student_records)


def latest_status_per_student(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return st.latest_status_per_student(r.status_changes, r.student_records)


def status_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return st.status_disagreement(r.status_changes, r.student_records)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return st.status_transitions(r.status_changes, r.student_records)


def status_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return st.status_history_gaps(r.status_changes, r.student_records)


def suspension_periods(spark: SparkSession, folder: str) -> DataFrame:
    return st.suspension_periods(_records(spark, folder).status_changes)


def status_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    return st.status_arrival_delay(_records(spark, folder).status_changes)


def late_status_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return st.late_status_quarantine(_records(spark, folder).status_changes)


def status_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return st.status_vocabulary(r.student_records, r.status_changes)


def key_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return rep.key_spelling_variants(r.student_records, r.enrolment_rows, r.status_changes)


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return rep.raw_column_profile(r.student_records, r.enrolment_rows, r.status_changes)


# --- features and the training table ----------------------------------------

def student_features(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return feat.student_features(r.student_records, r.enrolment_rows, r.status_changes)


def clean_features(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return feat.clean_features(r.student_records, r.enrolment_rows, r.status_changes)


def _training(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return feat.training_table(r.student_records, r.enrolment_rows, r.status_changes)


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training table, write it to a fresh folder below the work
    folder (so readers of an earlier copy are never disturbed), return it."""
    path = run_dir(spark, "training_table", _folder_key(folder))
    return feat.write_training_table(_training(spark, folder), path)


def landed_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """The training table from landed CSV files alone, written to a new folder.

    The files that were skipped are written beside the rows of each kind, see ``_ingest``.
    """
    files = read_table(spark, folder, "landing_files")
    training = feat.training_table(
        landed.student_records(landing_students_ingest(spark, folder), files),
        landed.enrolment_rows(landing_enrolments_ingest(spark, folder), files),
        landed.status_changes(landing_status_ingest(spark, folder), files))
    return feat.write_training_table(training, run_dir(spark, "landed_training_table", _folder_key(folder)))


def training_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    training = _training(spark, folder)
    path = run_dir(spark, "training_csv", _folder_key(folder))
    csv_io.write_csv(training, path)
    return csv_io.read_csv(spark, path, training.schema)


def features_as_of_term(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return tl.features_as_of_term(r.student_records, r.enrolment_rows, r.status_changes)


def dropout_rate_by_admission(spark: SparkSession, folder: str) -> DataFrame:
    return rep.dropout_rate_by_admission(_training(spark, folder))


def dropout_rate_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return rep.dropout_rate_by_demographics(_training(spark, folder))


def feature_summary_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return rep.feature_summary_by_year(_training(spark, folder))


def dropout_rate_by_course(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return rep.dropout_rate_by_course(stu.student_cohort(r.student_records), r.courses)


def course_intake_vs_seats(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    return rep.course_intake_vs_seats(stu.student_cohort(r.student_records), r.courses)


def course_rolling_dropouts(spark: SparkSession, folder: str) -> DataFrame:
    return rep.course_rolling_dropouts(stu.student_cohort(_records(spark, folder).student_records))


def _time_to_dropout(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    r = _records(spark, folder)
    training = _training(spark, folder)
    rows = st.cohort_status_rows(r.status_changes, r.student_records)
    return training, rep.time_to_dropout(training, rows)


def time_to_dropout(spark: SparkSession, folder: str) -> DataFrame:
    return _time_to_dropout(spark, folder)[1]


def cumulative_dropout_curve(spark: SparkSession, folder: str) -> DataFrame:
    training, ttd = _time_to_dropout(spark, folder)
    return rep.cumulative_dropout_curve(training, ttd)


# --- model preparation and evaluation -----------------------------------------

def label_encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.category_codes(_training(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.train_test_split(_training(spark, folder))


def _train_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    # Written first: the statistics take several passes over these rows.
    training = training_table(spark, folder)
    return training, mdl.split_sides(training)[0]


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    training, train = _train_rows(spark, folder)
    codes = mdl.fit_preparation(training, train)
    return mdl.scaler_statistics(codes.encode(train))


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.class_weights(_train_rows(spark, folder)[1])


def _rule_scored(spark: SparkSession, folder: str) -> DataFrame:
    training = _training(spark, folder)
    rule = (F.col("disciplina_reprovada") > F.col("disciplina_aprovada")).cast("int")
    return training.select(F.col(feat.LABEL).alias("label"), rule.alias("prediction"))


def rule_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return confusion_matrix(_rule_scored(spark, folder))


def rule_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return classification_report(_rule_scored(spark, folder))


_MODELS: dict = {}
_MODELS_LOCK = threading.Lock()


class _Fitted:
    """A trained model with the persisted training rows it came from."""

    def __init__(self, model, path, training, train, test):
        self.model, self.path = model, path
        self.training, self.train, self.test = training, train, test


def fitted_dropout_model(spark: SparkSession, folder: str, kind: str = "forest") -> _Fitted:
    """Train (once per process and folder) and persist the dropout model.

    The training table is written and re-read before fitting, and the model
    with its encoders, scaler statistics and class weights is saved below the
    work folder.
    """
    key = (folder.rstrip("/"), kind)
    with _MODELS_LOCK:
        if key in _MODELS:
            return _MODELS[key]
        base = run_dir(spark, "dropout_model", _folder_key(folder), kind)
        training = training_table(spark, folder)
        train, test = mdl.split_sides(training)
        model = mdl.train_model(training, train, kind)
        model.save(base + "/model")
        fitted = _Fitted(model, base + "/model", training, train, test)
        _MODELS[key] = fitted
        return fitted


def dropout_model(spark: SparkSession, folder: str) -> DataFrame:
    f = fitted_dropout_model(spark, folder)
    return mdl.test_report(f.model, f.test)


def dropout_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    f = fitted_dropout_model(spark, folder, "logistic")
    return mdl.test_report(f.model, f.test)


def dropout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    f = fitted_dropout_model(spark, folder)
    return f.model.score(f.test).select("id_discente", feat.LABEL, "probability", "prediction")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.feature_importance(fitted_dropout_model(spark, folder).model)


def model_accuracy_by_admission_year(spark: SparkSession, folder: str) -> DataFrame:
    f = fitted_dropout_model(spark, folder)
    return mdl.accuracy_by_admission_year(f.model.score(f.test))


def precision_recall_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    f = fitted_dropout_model(spark, folder)
    thresholds = [round(0.05 * i, 2) for i in range(1, 20)]
    return precision_recall_at(f.model.score(f.test), thresholds, label=feat.LABEL)


def _candidates(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    inputs = feat.feature_inputs(r.student_records, r.enrolment_rows, r.status_changes)
    labelled = feat.labelled_features(*inputs, keep=("status", "id_curso"))
    return mdl.active_candidates(labelled)


def active_student_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    f = fitted_dropout_model(spark, folder)
    scores = mdl.risk_scores(f.model, _candidates(spark, folder))
    path = run_dir(spark, "risk_scores", _folder_key(folder))
    scores.write.parquet(path)
    return spark.read.parquet(path)


def course_risk_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    f = fitted_dropout_model(spark, folder)
    return mdl.top_risk_per_course(f.model, _candidates(spark, folder),
                                   _records(spark, folder).courses)


def early_warning_model(spark: SparkSession, folder: str) -> DataFrame:
    r = _records(spark, folder)
    training = training_table(spark, folder)
    rows = enr.cohort_enrolment_rows(r.enrolment_rows, r.student_records)
    # Training passes over these rows many times, so they are worked out once.
    early = stored(tl.early_term_training(training, rows), run_dir(spark, "early_training", _folder_key(folder)))
    features = tuple(c for c in mdl.MODEL_FEATURES if c != "semestres_cursados")
    train, test = mdl.split_sides(early)
    model = mdl.train_model(early, train, "forest", features=features)
    return mdl.test_report(model, test)


def next_term_dropout_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the terms before 2022, save the model and score each later term."""
    r = _records(spark, folder)
    path = run_dir(spark, "next_term_model", _folder_key(folder))
    examples = stored(nxt.next_term_examples(
        stu.student_cohort(r.student_records), enr.cohort_enrolment_rows(r.enrolment_rows, r.student_records),
        st.cohort_status_rows(r.status_changes, r.student_records)), path + "/examples")
    past = examples.where(F.col("ano") < nxt.FIRST_TEST_YEAR)
    model = mdl.train_model(past, past, "forest", mdl.ForestParams(max_depth=8), nxt.FEATURES)
    model.save(path + "/model")
    return nxt.scores_by_term(model.score(examples.where(F.col("ano") >= nxt.FIRST_TEST_YEAR)))


def admission_year_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Train on admission years before each test year and score that year."""
    training = training_table(spark, folder)
    years = [row[0] for row in training.select("ano_ingresso").distinct().collect()]
    results = []
    for year in range(2014, 2023):
        if not any(y < year for y in years) or year not in years:
            continue
        train = training.where(F.col("ano_ingresso") < year)
        test = training.where(F.col("ano_ingresso") == year)
        model = mdl.train_model(training, train)
        scored = model.score(test)
        acc = scored.agg(F.avg((F.col(feat.LABEL) == F.col("prediction")).cast("double")))
        results.append((year, train.count(), test.count(), acc.first()[0]))
    return spark.createDataFrame(
        results, "test_year int, train_rows bigint, test_rows bigint, accuracy double")


def per_student_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Per-feature contributions for active students at or above 0.5 risk."""
    f = fitted_dropout_model(spark, folder)
    return mdl.risk_contributions(f.model, saved_trees(spark, f.path + "/classifier"), _candidates(spark, folder))


def same_person_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of enrolment keys that probably name one person, written before they are returned."""
    return stored(linkage.same_person_candidates(read_table(spark, folder, "registration_forms")),
                   run_dir(spark, "same_person", _folder_key(folder)))


def dropout_returns(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.dropout_returns(_records(spark, folder).student_records, same_person_candidates(spark, folder))


def dropout_risk_history(spark: SparkSession, folder: str) -> DataFrame:
    """Score the active students as of every extract and keep the history.

    Each extract time is one step: records known then (extracts up to it,
    enrolment terms up to its term, status changes recorded before it) give
    point-in-time features, the trained model scores the active students,
    and the scores are written under the step's id. Steps already written
    are skipped, so a stopped run resumes.
    """
    from dropscope.streaming import incremental, log_table

    f = fitted_dropout_model(spark, folder)
    r = _records(spark, folder)
    path = job_dir(spark, "risk_history", _folder_key(folder))
    times = sorted(row[0] for row in r.student_records.select("extracted_at").distinct().collect())
    done = incremental.processed_batches(spark, path)
    terms = {at: at.year * 10 + (1 if at.month < 8 else 2) for at in times}
    steps = [(step, at) for step, at in enumerate(times) if step not in done]
    if steps:
        # Every step needs the rows of all steps before it, so they are typed and grouped once.
        inputs = run_dir(spark, "risk_inputs", _folder_key(folder))
        parts = stored(tl.parts_by_term(r.enrolment_rows, sorted({terms[at] for _, at in steps})), inputs + "/sections")
        periods = stored(tl.first_recorded_periods(r.status_changes), inputs + "/periods")
    for step, at in steps:
        labelled = feat.labelled_features(
            stu.student_cohort(r.student_records.where(F.col("extracted_at") <= F.lit(at))),
            parts.where(F.col("known_from") <= terms[at]), periods.where(F.col("recorded_at") <= F.lit(at)),
            keep=("status", "id_curso"), aggregate=feat.merged_aggregates)
        scored = f.model.score(mdl.active_candidates(labelled)).select(
            "id_discente", F.lit(at).alias("scored_at"), "id_curso", "probability", "prediction")
        log_table.write_batch(scored, step, f"{path}/scores")
        spark.createDataFrame([(step,)], "batch_id int").write.mode("append").parquet(
            f"{path}/processed")
    return log_table.read_all(spark, f"{path}/scores")


def forest_hyperparameter_search(spark: SparkSession, folder: str) -> DataFrame:
    training = training_table(spark, folder)
    train = mdl.split_sides(training)[0]
    return mdl.cross_validated_grid(training, train)

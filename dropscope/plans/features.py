"""Per-student features and the labelled training table.

Plan shape: enrolment rows are
aggregated once by (student, section) into outcome flags, grade sum and
count, first absence count and make-up sum, and then once by student; status
changes are aggregated once by student. Both results join the cohort on the
student key. Exact distinct counts therefore never need an expand step and
each grouping combines partially on the map side. The cohort is worked out once:
its left joins leave out the aggregates of all other students.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropscope.functions.text import (
    OUTCOME_CATEGORIES, dropout_flag, parse_int, t_text_flag)
from dropscope.plans.enrolments import distinct_typed_enrolments
from dropscope.plans.status import status_periods
from dropscope.plans.students import student_cohort

AS_OF_YEAR = 2025
MIN_ADMISSION_YEAR = 2010
VALID_SEX = ("M", "F")

ENROLMENT_FEATURES = (
    "disciplinas_cursadas",
    *[f"disciplina_{c}" for c in OUTCOME_CATEGORIES],
    "media_final_geral", "total_faltas", "total_reposicoes")
FEATURE_COLUMNS = (
    "id_discente", "sexo", "raca", "ano_nascimento", "ano_ingresso", "periodo_ingresso",
    "cotista", "idade", *ENROLMENT_FEATURES, "semestres_cursados")
ENROLMENT_INPUTS = ("id_discente", "id_turma", "categoria", "media_final", "numero_total_faltas",
                    "reposicao", "src_file", "src_line")
LABEL = "aluno_evadio"
TRAINING_COLUMNS = (*FEATURE_COLUMNS, LABEL)


def round2(c: Column | str) -> Column:
    """Round half-even to two places the way ``rint(x * 100) / 100`` does."""
    col = F.col(c) if isinstance(c, str) else c
    return F.rint(col * 100) / 100


def section_parts(enrolments: DataFrame, *keys: str) -> DataFrame:
    """What typed, de-duplicated enrolment rows add to their student's features, per section.

    Expects ``id_discente``, ``id_turma``, ``categoria``, ``media_final``,
    ``numero_total_faltas``, ``reposicao``, ``src_file`` and ``src_line``.
    Parts of different rows, here also apart by ``keys``, can be merged later.
    Grades are summed as decimals so partition order cannot change a rounded
    mean.
    """
    first_absence = F.min(F.when(
        F.col("numero_total_faltas").isNotNull(),
        F.struct("src_file", "src_line", "numero_total_faltas")))
    return enrolments.groupBy("id_discente", "id_turma", *keys).agg(
        *[F.max((F.col("categoria") == c).cast("int")).alias("_is_" + c)
          for c in OUTCOME_CATEGORIES],
        F.sum(F.col("media_final").cast("decimal(38,12)")).alias("_grade_sum"),
        F.count("media_final").alias("_grade_n"),
        first_absence.alias("_first_absence"),
        F.sum("reposicao").alias("_makeups"))


def merged_aggregates(parts: DataFrame) -> DataFrame:
    """Per-student enrolment features from section parts, of which a section may have several."""
    return _student_aggregates(parts.groupBy("id_discente", "id_turma").agg(
        *[F.max("_is_" + c).alias("_is_" + c) for c in OUTCOME_CATEGORIES],
        *[F.sum(c).alias(c) for c in ("_grade_sum", "_grade_n", "_makeups")],
        F.min("_first_absence").alias("_first_absence")))


def enrolment_aggregates(enrolments: DataFrame) -> DataFrame:
    """Per-student enrolment features from the rows that ``section_parts`` takes.

    Rows without a section feed only the grade mean and the make-up sum.
    """
    return _student_aggregates(section_parts(enrolments))


def _student_aggregates(per_section: DataFrame) -> DataFrame:
    has_section = F.col("id_turma").isNotNull()
    per_student = per_section.groupBy("id_discente").agg(
        F.count("id_turma").alias("disciplinas_cursadas"),
        *[F.sum(F.when(has_section, F.col("_is_" + c)).otherwise(0)).cast("long")
          .alias("disciplina_" + c) for c in OUTCOME_CATEGORIES],
        (F.sum("_grade_sum") / F.sum("_grade_n")).cast("double").alias("_mean"),
        F.sum(F.when(has_section, F.col("_first_absence.numero_total_faltas"))).alias("_absences"),
        F.sum("_makeups").cast("long").alias("total_reposicoes"))
    return per_student.select(
        "id_discente", "disciplinas_cursadas",
        *[f"disciplina_{c}" for c in OUTCOME_CATEGORIES],
        round2(F.coalesce("_mean", F.lit(0.0))).alias("media_final_geral"),
        round2(F.coalesce("_absences", F.lit(0.0))).alias("total_faltas"),
        "total_reposicoes")


def status_aggregates(status_rows: DataFrame) -> DataFrame:
    """Per-student count of distinct periods with a status change."""
    return status_rows.groupBy("id_discente").agg(
        F.count_distinct("semestre").alias("semestres_cursados"))


def features_from(cohort: DataFrame, enrolments: DataFrame, status_rows: DataFrame,
                  as_of_year: int = AS_OF_YEAR, aggregate=enrolment_aggregates) -> DataFrame:
    """Join cohort rows with enrolment and status aggregates into feature rows.

    ``aggregate`` makes per-student features of ``enrolments``; for stored
    section parts it is ``merged_aggregates``.

    Students without enrolments keep null outcome counts (so the training
    filter removes them) and zero for the other enrolment features.
    """
    enrol = aggregate(enrolments)
    status = status_aggregates(status_rows)
    joined = cohort.join(enrol, "id_discente", "left").join(status, "id_discente", "left")
    birth = parse_int("ano_nascimento")
    return joined.select(
        "id_discente", "sexo", "raca",
        birth.alias("ano_nascimento"),
        parse_int("ano_ingresso").alias("ano_ingresso"),
        parse_int("periodo_ingresso").alias("periodo_ingresso"),
        t_text_flag("cotista").alias("cotista"),
        (F.lit(as_of_year) - birth).cast("int").alias("idade"),
        F.coalesce("disciplinas_cursadas", F.lit(0)).cast("long").alias("disciplinas_cursadas"),
        *[f"disciplina_{c}" for c in OUTCOME_CATEGORIES],
        F.coalesce("media_final_geral", F.lit(0.0)).alias("media_final_geral"),
        F.coalesce("total_faltas", F.lit(0.0)).alias("total_faltas"),
        F.coalesce("total_reposicoes", F.lit(0)).cast("long").alias("total_reposicoes"),
        F.coalesce("semestres_cursados", F.lit(0)).cast("long").alias("semestres_cursados"),
        *([] if "status" not in cohort.columns else [F.col("status")]),
        *([] if "id_curso" not in cohort.columns else [F.col("id_curso")]))


def feature_inputs(student_records: DataFrame, enrolment_rows: DataFrame,
                   status_changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The cohort, and the enrolment rows and status periods of all students."""
    enrolments = distinct_typed_enrolments(enrolment_rows, ENROLMENT_INPUTS)
    return (student_cohort(student_records), enrolments.where(F.col("id_discente").isNotNull()),
            status_periods(status_changes))


def student_features(student_records: DataFrame, enrolment_rows: DataFrame,
                     status_changes: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """One feature row per cohort student."""
    cohort, enrolments, status_rows = feature_inputs(student_records, enrolment_rows, status_changes)
    return features_from(cohort, enrolments, status_rows, as_of_year).select(*FEATURE_COLUMNS)


def usable_rows(features: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """Rows fit for training: admitted in 2010 or later, sex recorded exactly
    as ``M`` or ``F``, and no null in any of ``columns``."""
    return (features
            .where((F.col("ano_ingresso") >= MIN_ADMISSION_YEAR)
                   & F.col("sexo").isin(*VALID_SEX))
            .na.drop("any", subset=list(columns)))


def clean_features(student_records: DataFrame, enrolment_rows: DataFrame,
                   status_changes: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Feature rows without the students unusable for training (no label)."""
    return usable_rows(student_features(student_records, enrolment_rows, status_changes,
                                        as_of_year))


def labelled_features(cohort: DataFrame, enrolments: DataFrame, status_rows: DataFrame,
                      as_of_year: int = AS_OF_YEAR, keep=(), aggregate=enrolment_aggregates) -> DataFrame:
    """Training rows from prepared inputs; the label is derived from the status
    before that column is dropped. ``keep`` names extra cohort columns to carry."""
    features = features_from(cohort, enrolments, status_rows, as_of_year, aggregate)
    labelled = features.withColumn(LABEL, dropout_flag("status"))
    return usable_rows(labelled, TRAINING_COLUMNS).select(*TRAINING_COLUMNS, *keep)


def training_table(student_records: DataFrame, enrolment_rows: DataFrame,
                   status_changes: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Labelled, null-free training rows, one per usable cohort student."""
    cohort, enrolments, status_rows = feature_inputs(student_records, enrolment_rows, status_changes)
    return labelled_features(cohort, enrolments, status_rows, as_of_year)


def write_training_table(training: DataFrame, path: str) -> DataFrame:
    """Persist the training table as a new Parquet folder and return it re-read.

    Reading the written table back cuts the lineage, so model fitting and
    repeated scoring do not recompute the feature pipeline.
    """
    training.write.parquet(path)
    return training.sparkSession.read.parquet(path)

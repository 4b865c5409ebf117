"""Status changes: typing, cohort history, latest status and history reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropscope.functions.dates import (
    MICROS_PER_DAY, day_start_micros, parse_change_date, utc_date, whole_days_between)
from dropscope.functions.text import (
    contains_dropout_word, dropout_flag, fold_status, normalize_key, parse_int, strip)
from dropscope.operators.rows import distinct_source_rows, latest_per_key
from dropscope.plans.students import cohort_keys, current_students, student_cohort

# Marker for a missing year or term inside a period key, so such changes
# still count as a period of their own.
MISSING_PART = "nan"
SUSPENDED = "TRANCADO"


def status_date_parse(status_changes: DataFrame) -> DataFrame:
    """Typed status changes, each source row once.

    The change date is read from its mixed text layouts, year and term become
    integers and the status text is folded to upper-case ASCII.
    """
    return distinct_source_rows(status_changes).select(
        "src_file", "src_line",
        normalize_key("id_discente").alias("id_discente"),
        fold_status("situacao").alias("situacao_norm"),
        parse_int("ano_alteracao_situacao").alias("change_year"),
        parse_int("periodo_alteracao_situacao").alias("change_term"),
        parse_change_date("data_alteracao_situacao").alias("change_date"),
        "recorded_at")


def period_key(year_col: str, term_col: str) -> F.Column:
    """``<year>.<term>`` from stripped texts, with ``nan`` for a missing part."""
    return F.concat_ws(".", F.coalesce(strip(year_col), F.lit(MISSING_PART)),
                       F.coalesce(strip(term_col), F.lit(MISSING_PART)))


def status_periods(status_changes: DataFrame, *keep: str) -> DataFrame:
    """Student key and period of every status change, with the columns to ``keep``.

    Rows delivered twice stay, as distinct counts don't need them removed.
    """
    return status_changes.select(
        normalize_key("id_discente").alias("id_discente"),
        period_key("ano_alteracao_situacao", "periodo_alteracao_situacao").alias("semestre"), *keep
    ).where(F.col("id_discente").isNotNull())


def cohort_status_rows(status_changes: DataFrame, student_records: DataFrame) -> DataFrame:
    """Cohort status changes, each source row once, with folded status, period
    key, parsed change date and parsed year and term."""
    keyed = (status_changes.withColumn("id_discente", normalize_key("id_discente"))
             .where(F.col("id_discente").isNotNull()))
    in_cohort = keyed.join(cohort_keys(student_records), "id_discente", "left_semi")
    return distinct_source_rows(in_cohort).select(
        "id_discente",
        fold_status("situacao").alias("situacao"),
        period_key("ano_alteracao_situacao", "periodo_alteracao_situacao").alias("semestre"),
        "data_alteracao_situacao", "recorded_at", "src_file", "src_line",
        parse_change_date("data_alteracao_situacao").alias("change_date"),
        parse_int("ano_alteracao_situacao").alias("change_year"),
        parse_int("periodo_alteracao_situacao").alias("change_term"))


def cohort_status_history(status_changes: DataFrame, student_records: DataFrame) -> DataFrame:
    """The cohort's status changes with status text folded to upper-case ASCII."""
    return cohort_status_rows(status_changes, student_records).select(
        "id_discente", "situacao", "semestre", "data_alteracao_situacao",
        "recorded_at", "src_file", "src_line")


def _latest_order():
    """Order of status changes: change date with missing dates latest, then
    arrival time, then source file and line."""
    return [F.col("change_date").isNull(), "change_date", "recorded_at",
            "src_file", "src_line"]


def latest_status(rows: DataFrame) -> DataFrame:
    """Latest change per student from typed rows (see :func:`_latest_order`)."""
    return latest_per_key(rows, ["id_discente"], _latest_order(),
                          ["situacao", "change_date"],
                          [F.count(F.lit(1)).alias("n_changes")])


def latest_status_per_student(status_changes: DataFrame,
                              student_records: DataFrame) -> DataFrame:
    """Each cohort student's latest recorded status change."""
    return latest_status(cohort_status_rows(status_changes, student_records))


def status_disagreement(status_changes: DataFrame, student_records: DataFrame) -> DataFrame:
    """Cohort students whose record status and latest change disagree on dropout."""
    latest = latest_status_per_student(status_changes, student_records)
    cohort = student_cohort(student_records).select("id_discente", "status")
    joined = cohort.join(latest, "id_discente")
    out = joined.select(
        "id_discente", "status", F.col("situacao").alias("latest_situacao"),
        (dropout_flag("status") == 1).alias("record_dropout"),
        F.coalesce(contains_dropout_word("situacao"), F.lit(False)).alias("history_dropout"))
    return out.where(F.col("record_dropout") != F.col("history_dropout"))


def status_transitions(status_changes: DataFrame, student_records: DataFrame) -> DataFrame:
    """Counts of consecutive status pairs that differ, across cohort histories.

    Each student's history is ordered by a window partitioned by student; a
    history is at most a few dozen changes, so no partition grows with the
    table.
    """
    rows = cohort_status_rows(status_changes, student_records)
    order = Window.partitionBy("id_discente").orderBy(
        F.col("change_date").asc_nulls_last(), "recorded_at", "src_file", "src_line")
    pairs = rows.select("id_discente", F.lag("situacao").over(order).alias("from_status"),
                        F.col("situacao").alias("to_status"),
                        F.row_number().over(order).alias("_n"))
    changed = pairs.where((F.col("_n") > 1)
                          & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    per_student = changed.groupBy("from_status", "to_status", "id_discente").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_student.groupBy("from_status", "to_status").agg(
        F.sum("_n").alias("transitions"), F.count(F.lit(1)).alias("students"))


def status_history_gaps(status_changes: DataFrame, student_records: DataFrame) -> DataFrame:
    """Cohort students whose status history skips terms between first and last change."""
    rows = cohort_status_rows(status_changes, student_records)
    idx = (F.col("change_year") * 2 + F.col("change_term") - 1).alias("_idx")
    indexed = rows.where(F.col("change_year").isNotNull() & F.col("change_term").isNotNull())
    per_index = indexed.groupBy("id_discente", idx).agg(F.count(F.lit(1)).alias("_n"))
    per_student = per_index.groupBy("id_discente").agg(
        F.min("_idx").alias("first_index"), F.max("_idx").alias("last_index"),
        F.count(F.lit(1)).alias("present"))
    return (per_student
            .withColumn("missing", (F.col("last_index") - F.col("first_index") + 1
                                    - F.col("present")).cast("long"))
            .where(F.col("missing") > 0))


def suspension_periods(status_changes: DataFrame) -> DataFrame:
    """Enrolment suspension periods derived from each student's status history.

    A period starts at a suspended change whose predecessor is absent or not
    suspended, and ends at the next change that is not suspended.
    """
    typed = status_date_parse(status_changes).where(
        F.col("id_discente").isNotNull() & F.col("change_date").isNotNull())
    order = Window.partitionBy("id_discente").orderBy(
        "change_date", "recorded_at", "src_file", "src_line")
    marked = typed.select(
        "id_discente", "src_file", "src_line", "change_date", "recorded_at",
        F.coalesce(F.col("situacao_norm") == SUSPENDED, F.lit(False)).alias("_susp"),
        F.coalesce(F.lag(F.col("situacao_norm") == SUSPENDED).over(order),
                   F.lit(False)).alias("_prev_susp"))
    # Each run of changes (suspended or not) gets an id; a suspended run's
    # end is the first change of the following run.
    runs = marked.withColumn(
        "_run", F.sum((F.col("_susp") != F.col("_prev_susp")).cast("int")).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_run = runs.groupBy("id_discente", "_run").agg(
        F.max("_susp").alias("_susp"),
        F.min(F.struct("change_date", "recorded_at", "src_file", "src_line")).alias("_start"),
        F.count(F.lit(1)).alias("changes"))
    following = Window.partitionBy("id_discente").orderBy("_run")
    with_end = per_run.withColumn("end_date", F.lead("_start.change_date").over(following))
    return (with_end.where("_susp")
            .select("id_discente",
                    F.col("_start.src_file").alias("start_src_file"),
                    F.col("_start.src_line").alias("start_src_line"),
                    F.col("_start.change_date").alias("start_date"),
                    "end_date",
                    F.datediff("end_date", "_start.change_date").alias("days"),
                    "changes"))


def status_arrival_delay(status_changes: DataFrame) -> DataFrame:
    """How late status changes arrive after they happen, per year of change."""
    typed = status_date_parse(status_changes)
    delay = F.datediff(utc_date("recorded_at"), "change_date")
    dated = typed.select(F.year("change_date").alias("change_year"), delay.alias("d"))
    has = F.col("change_year").isNotNull()
    return dated.groupBy("change_year").agg(
        F.count(F.lit(1)).alias("changes"),
        F.when(has, F.count(F.when(F.col("d") > 30, 1))).alias("late_30"),
        F.when(has, F.count(F.when(F.col("d") > 180, 1))).alias("late_180"),
        F.max("d").alias("max_delay"), F.min("d").alias("min_delay"),
        F.when(has, F.count(F.when(F.col("d") < 0, 1))).alias("early"))


LATE_AFTER_DAYS = 180


def late_status_quarantine(status_changes: DataFrame,
                           late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Status changes without a readable date, or recorded too long after it."""
    rows = distinct_source_rows(status_changes).withColumn(
        "_date", parse_change_date("data_alteracao_situacao"))
    delay = whole_days_between("_date", "recorded_at")
    late = (F.unix_micros("recorded_at")
            > day_start_micros("_date") + late_after_days * MICROS_PER_DAY)
    return (rows.select(
        "src_file", "src_line", "id_discente", "data_alteracao_situacao", "recorded_at",
        F.when(F.col("_date").isNull(), "no_date").when(late, "late").alias("reason"),
        F.when(F.col("_date").isNotNull(), delay).alias("delay_days"))
        .where(F.col("reason").isNotNull()))


def status_vocabulary(student_records: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Folded status vocabulary of both sources with counts and dropout meaning.

    Raw variants are counted in two grouping levels (folded text and raw
    text, then folded text).
    """
    sources = (student_records.select(F.lit("student_records").alias("source"),
                                      F.col("status").alias("raw"))
               .unionByName(status_changes.select(F.lit("status_changes").alias("source"),
                                                  F.col("situacao").alias("raw"))))
    per_raw = (sources.groupBy("source", "raw").agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("folded", fold_status("raw")))
    return per_raw.groupBy("source", "folded").agg(
        F.sum("_rows").alias("rows"),
        F.count("raw").alias("raw_variants"),
        F.coalesce(F.max(contains_dropout_word(F.upper("raw"))), F.lit(False))
        .alias("label_dropout"),
        F.coalesce(contains_dropout_word(F.col("folded")), F.lit(False))
        .alias("folded_dropout"))

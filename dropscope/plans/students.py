"""Student extracts: current state, cohort, label and status history.

Student data arrives as periodic extracts (one row per student per extract);
a later extract supersedes an earlier one. Keys are normalised (stripped,
lower-cased) because exports spell them inconsistently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropscope.functions.text import dropout_flag, normalize_key, strip
from dropscope.operators.rows import latest_per_key

UNDERGRADUATE = "GRADUAÇÃO"
LINEAGE = ("extracted_at", "src_file", "src_line")
COHORT_COLUMNS = ("id_discente", "status", "sexo", "raca", "ano_nascimento",
                  "ano_ingresso", "periodo_ingresso", "cotista", "id_curso")
# Attributes compared between consecutive extracts of a student.
TRACKED_ATTRIBUTES = ("status", "nivel_ensino", "sexo", "raca", "ano_nascimento",
                      "ano_ingresso", "periodo_ingresso", "cotista", "id_curso", "curso")


def keyed_records(records: DataFrame) -> DataFrame:
    """Student rows with a normalised, non-null key."""
    return (records.withColumn("id_discente", normalize_key("id_discente"))
            .where(F.col("id_discente").isNotNull()))


def _attributes(records: DataFrame) -> list[str]:
    return [c for c in records.columns if c not in ("id_discente", *LINEAGE)]


def student_extracts(records: DataFrame) -> DataFrame:
    """One row per (student, extracted_at): the extract's row for the student.

    Within one extract, ties go to the larger source file, then line.
    """
    attrs = _attributes(records)
    return latest_per_key(keyed_records(records), ["id_discente", "extracted_at"],
                          ["src_file", "src_line"], [*attrs, "src_file", "src_line"])


def current_students(records: DataFrame) -> DataFrame:
    """Current-state table: each student's row from their latest extract.

    Ties go to the larger source file, then line; ``n_extracts`` counts the
    distinct extraction times seen for the key. The pick is a commutative
    maximum, so merging extracts one at a time in any order gives this table.
    """
    attrs = _attributes(records)
    per_extract = student_extracts(records)
    latest = latest_per_key(per_extract, ["id_discente"], list(LINEAGE),
                            [*attrs, *LINEAGE],
                            [F.count(F.lit(1)).alias("n_extracts")])
    return latest.select("id_discente", *attrs, *LINEAGE, "n_extracts")


def is_undergraduate(level_col: str = "nivel_ensino"):
    return F.upper(strip(level_col)) == UNDERGRADUATE


def current_rows(records: DataFrame, columns: list[str]) -> DataFrame:
    """Each student's current row, projected to ``columns``.

    The latest row by (extracted_at, src_file, src_line) over all rows is the
    same row ``current_students`` picks through its per-extract step, so one
    aggregation suffices, and only the named columns are read and shuffled.
    """
    keyed = keyed_records(records.select("id_discente", *columns, *LINEAGE))
    return latest_per_key(keyed, ["id_discente"], list(LINEAGE), columns)


def student_cohort(records: DataFrame) -> DataFrame:
    """Undergraduates among the current student rows (accents matter)."""
    return (current_rows(records, [*COHORT_COLUMNS[1:], "nivel_ensino"])
            .where(is_undergraduate()).select(*COHORT_COLUMNS))


def cohort_keys(records: DataFrame) -> DataFrame:
    """Keys of the undergraduate cohort, for semi joins."""
    return student_cohort(records).select("id_discente")


def dropout_label(records: DataFrame) -> DataFrame:
    """Dropout label of every cohort student from their current status."""
    return (student_cohort(records)
            .select("id_discente", "status",
                    dropout_flag("status").alias("aluno_evadio")))


def student_status_versions(records: DataFrame) -> DataFrame:
    """Status history across extracts as validity intervals.

    Consecutive extracts with the same status (null equal to null) form one
    version; ``valid_to`` is the start of the next version.
    """
    per_extract = student_extracts(records).select("id_discente", "extracted_at", "status")
    by_time = Window.partitionBy("id_discente").orderBy("extracted_at")
    starts = (per_extract
              .withColumn("_prev", F.lag("status").over(by_time))
              .withColumn("_first", F.row_number().over(by_time) == 1)
              .where(F.col("_first") | ~F.col("status").eqNullSafe(F.col("_prev"))))
    return (starts
            .select("id_discente", "status", F.col("extracted_at").alias("valid_from"))
            .withColumn("valid_to", F.lead("valid_from").over(
                Window.partitionBy("id_discente").orderBy("valid_from")))
            .withColumn("is_current", F.col("valid_to").isNull()))


def student_extract_changes(records: DataFrame) -> DataFrame:
    """Attributes that changed between consecutive extracts of a student."""
    cols = [c for c in TRACKED_ATTRIBUTES if c in records.columns]
    per_extract = student_extracts(records).select(
        "id_discente", "extracted_at", *[F.col(c).cast("string").alias(c) for c in cols])
    by_time = Window.partitionBy("id_discente").orderBy("extracted_at")
    with_prev = per_extract.select(
        "id_discente", "extracted_at", F.row_number().over(by_time).alias("_n"),
        *cols, *[F.lag(c).over(by_time).alias("_prev_" + c) for c in cols])
    diffs = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("_prev_" + c)),
               F.struct(F.lit(c).alias("column_name"),
                        F.col("_prev_" + c).alias("old_value"),
                        F.col(c).alias("new_value")))
        for c in cols])
    return (with_prev.where(F.col("_n") > 1)
            .select("id_discente", "extracted_at",
                    F.explode(F.filter(diffs, lambda d: d.isNotNull())).alias("d"))
            .select("id_discente", "extracted_at", "d.column_name", "d.old_value",
                    "d.new_value"))

"""Enrolment rows: typing, cohort selection, validation and audits.

Enrolment rows are the largest table (several million rows per scale unit)
and section ``1`` is a hot key holding about a tenth of them. Every grouping
here is a hash aggregation with map-side partial aggregation, and exact
distinct counts are written as two grouping levels so the hot section is
combined per map task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropscope.functions.text import (
    categorize_outcome, is_blank, is_unparsable_number, normalize_key,
    parse_number, strip, true_text_flag)
from dropscope.operators.rows import SOURCE_ROW, distinct_source_rows
from dropscope.plans.students import cohort_keys, keyed_records

TYPED_COLUMNS = ("id_discente", "id_turma", "descricao", "categoria", "media_final",
                 "numero_total_faltas", "reposicao", "src_file", "src_line")


# Typed columns that come from a raw column of another name.
RAW_NAMES = {"id_discente": "discente", "categoria": "descricao"}


def raw_columns(columns: Sequence[str]) -> list[str]:
    """The raw columns that typed columns need, and the source row."""
    return list(dict.fromkeys([*SOURCE_ROW, *(RAW_NAMES.get(c, c) for c in columns)]))


def typed_enrolments(enrolment_rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Enrolment rows with a normalised key, outcome category and parsed values.

    Grades use a decimal comma; a grade or absence text that is not a plain
    number is null. The make-up flag is 1 only for the exact text ``True``.
    With ``columns``, only these typed columns are returned.
    """
    typed = {
        "id_discente": normalize_key("discente"),
        "id_turma": F.col("id_turma"),
        "descricao": F.col("descricao"),
        "categoria": categorize_outcome("descricao"),
        "media_final": parse_number("media_final", decimal_comma=True),
        "numero_total_faltas": parse_number("numero_total_faltas"),
        "reposicao": true_text_flag("reposicao"),
        **{c: F.col(c) for c in ("ano", "periodo", *SOURCE_ROW)},
    }
    return enrolment_rows.select(*[typed[c].alias(c) for c in columns or typed])


def distinct_typed_enrolments(enrolment_rows: DataFrame,
                              columns: Sequence[str] | None = None) -> DataFrame:
    """Typed enrolment rows of all students, each source row once.

    Raw rows are de-duplicated before parsing, so parsing runs after the
    shuffle (in parallel, once per source row) instead of on every copy. With
    ``columns``, only what these typed columns need is read and shuffled.
    """
    return typed_enrolments(distinct_source_rows(enrolment_rows, columns and raw_columns(columns)), columns)


def cohort_enrolment_rows(enrolment_rows: DataFrame, student_records: DataFrame) -> DataFrame:
    """Typed, de-duplicated enrolment rows of cohort students (with term text)."""
    typed = distinct_typed_enrolments(enrolment_rows).where(F.col("id_discente").isNotNull())
    return typed.join(cohort_keys(student_records), "id_discente", "left_semi")


def cohort_enrolments(enrolment_rows: DataFrame, student_records: DataFrame) -> DataFrame:
    """The cohort's enrolment rows, typed and categorised."""
    return cohort_enrolment_rows(enrolment_rows, student_records).select(*TYPED_COLUMNS)


QUARANTINE_RULES = ("null_student", "unknown_student", "null_section", "bad_grade",
                    "bad_absences")


def _first_failing_rule(known: str = "_known") -> F.Column:
    bad_grade = (F.col("media_final").isNotNull()
                 & (strip("media_final") != "")
                 & is_unparsable_number("media_final", decimal_comma=True))
    return (F.when(is_blank("discente"), "null_student")
            .when(~F.col(known), "unknown_student")
            .when(F.col("id_turma").isNull(), "null_section")
            .when(bad_grade, "bad_grade")
            .when(is_unparsable_number("numero_total_faltas"), "bad_absences"))


def _with_known_flag(enrolment_rows: DataFrame, student_records: DataFrame) -> DataFrame:
    """Enrolment rows flagged by whether their student key exists.

    The known keys are the distinct normalised student keys; the join is a
    left outer equi-join that the optimiser may broadcast when the key set is
    small and otherwise shuffles on the key.
    """
    known = (keyed_records(student_records).select("id_discente").distinct()
             .withColumn("_known", F.lit(True)))
    keyed = enrolment_rows.withColumn("_key", normalize_key("discente"))
    joined = keyed.join(known.withColumnRenamed("id_discente", "_key"), "_key", "left")
    return joined.withColumn("_known", F.coalesce(F.col("_known"), F.lit(False)))


def validate_enrolments(enrolment_rows: DataFrame, student_records: DataFrame) -> DataFrame:
    """Every enrolment row with ``reason``, its first failing rule (null if valid)."""
    flagged = _with_known_flag(enrolment_rows, student_records)
    return flagged.withColumn("reason", _first_failing_rule()).drop("_known", "_key")


def enrolment_quarantine(checked: DataFrame) -> DataFrame:
    """Failing rows among checked ones, with their first failing rule and copy count."""
    return (checked.where(F.col("reason").isNotNull())
            .groupBy("src_file", "src_line", "discente", "reason")
            .agg(F.count(F.lit(1)).alias("n")))


def split_enrolments(enrolment_rows: DataFrame, student_records: DataFrame, path: str) -> None:
    """Write valid rows to ``<path>/valid=true`` and failing rows, with their
    reason, to ``<path>/valid=false``, in one pass; ``path`` must be new."""
    checked = validate_enrolments(enrolment_rows, student_records)
    (checked.withColumn("valid", F.col("reason").isNull())
     .write.partitionBy("valid").parquet(path))


def orphan_enrolments_by_file(enrolment_rows: DataFrame,
                              student_records: DataFrame) -> DataFrame:
    """Per source file: all rows, key-less rows, orphan rows and orphan keys.

    Orphan keys are counted distinct in two grouping levels (file and key,
    then file) so no exact distinct aggregate needs an expand step.
    """
    flagged = _with_known_flag(enrolment_rows, student_records)
    flagged = flagged.select(
        "src_file",
        F.when(~is_blank("discente") & ~F.col("_known"), F.col("_key")).alias("_orphan"),
        is_blank("discente").alias("_null"))
    per_key = (flagged.groupBy("src_file", "_orphan")
               .agg(F.count(F.lit(1)).alias("_rows"),
                    F.sum(F.col("_null").cast("long")).alias("_nulls")))
    return (per_key.groupBy("src_file")
            .agg(F.sum("_rows").alias("total_rows"),
                 F.sum("_nulls").alias("null_key_rows"),
                 F.coalesce(F.sum(F.when(F.col("_orphan").isNotNull(), F.col("_rows"))),
                            F.lit(0)).cast("long").alias("orphan_rows"),
                 F.count("_orphan").alias("orphan_keys")))


def grade_text_audit(enrolment_rows: DataFrame) -> DataFrame:
    """Raw grade and absence texts that do not parse as numbers, with counts."""
    failing = F.array(
        F.when(is_unparsable_number("media_final", decimal_comma=True),
               F.struct(F.lit("media_final").alias("column"),
                        F.col("media_final").alias("value"))),
        F.when(is_unparsable_number("numero_total_faltas"),
               F.struct(F.lit("numero_total_faltas").alias("column"),
                        F.col("numero_total_faltas").alias("value"))))
    return (enrolment_rows
            .select(F.explode(F.filter(failing, lambda x: x.isNotNull())).alias("f"))
            .groupBy("f.column", "f.value").agg(F.count(F.lit(1)).alias("rows")))

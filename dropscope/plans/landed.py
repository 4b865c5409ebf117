"""Record tables from landed CSV files, so that features need no other source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropscope.functions.text import strip

# Texts that stand for a missing value in the exports.
NULL_TEXTS = ("NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
              "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")
_LINEAGE = ("file_name", "line_no")


def _records(aligned: DataFrame, landing_files: DataFrame, arrival: str) -> DataFrame:
    """Aligned rows with missing values as nulls, and with source file, line and arrival time."""
    received = landing_files.select("file_name", F.col("received_at").alias(arrival))
    values = [F.when(~F.col(c).isin(*NULL_TEXTS), F.col(c)).alias(c) for c in aligned.columns if c not in _LINEAGE]
    rows = aligned.select(F.col("file_name").alias("src_file"), F.col("line_no").cast("long").alias("src_line"), *values)
    return rows.join(received.withColumnRenamed("file_name", "src_file"), "src_file")


def student_records(aligned: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Student rows; a file counts as extracted when it was received, so the last one received wins."""
    return _records(aligned, landing_files, "extracted_at").withColumn("id_curso", F.lit(None).cast("long"))


def enrolment_rows(aligned: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Enrolment rows; a section that isn't a whole number is null. Files name no year or term."""
    section = F.when(strip("id_turma").rlike("^[+-]?[0-9]+$"), strip("id_turma").try_cast("long"))
    unknown = F.lit(None).cast("string")
    return (_records(aligned, landing_files, "received_at").withColumnRenamed("id_discente", "discente")
            .withColumns({"id_turma": section, "ano": unknown, "periodo": unknown}).drop("received_at"))


def status_changes(aligned: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Status changes, recorded when their file was received."""
    return _records(aligned, landing_files, "recorded_at")

"""Semicolon-separated CSV folders for hand-offs to other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# ';' separators, a header line, '"' quoting with doubled quotes, UTF-8. White
# space and line breaks in text stay; null is written as \N, empty text as "".
CSV_OPTIONS = {"sep": ";", "header": "true", "quote": '"', "escape": '"',
               "encoding": "UTF-8", "nullValue": "\\N", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new CSV folder; fails if ``path`` exists."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a declared schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).option("mode", "FAILFAST").csv(path)

"""Record tables as delivered by the nightly exports (one Parquet table each)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RECORD_TABLES = (
    "student_records", "enrolment_rows", "status_changes",
    "sections", "courses", "landing_files",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, path: str) -> DataFrame:
    """Write a frame to a new folder and read it back, which cuts its lineage."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@dataclass(frozen=True)
class Records:
    """The raw tables one job works on; each attribute is a lazy DataFrame."""

    student_records: DataFrame
    enrolment_rows: DataFrame
    status_changes: DataFrame
    sections: DataFrame | None = None
    courses: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Records":
        return cls(
            student_records=read_table(spark, folder, "student_records"),
            enrolment_rows=read_table(spark, folder, "enrolment_rows"),
            status_changes=read_table(spark, folder, "status_changes"),
            sections=read_table(spark, folder, "sections"),
            courses=read_table(spark, folder, "courses"),
        )

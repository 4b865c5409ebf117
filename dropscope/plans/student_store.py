"""The stored table of students that every extract is merged into.

A row has the student's current attributes and a short history: for each
extract the status it gave. Both come from maxima, so extracts may be merged in
any order, one by one or together, and again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropscope.plans.students import LINEAGE, _attributes, student_extracts
from dropscope.sources.bucket_table import BucketTable

_SEEN = "extracted_at, src_file, src_line, status"


def _state(records: DataFrame) -> DataFrame:
    """Extract rows in the shape of the stored table, one per student and extract."""
    rows = student_extracts(records)
    return rows.select("id_discente", *_attributes(records), *LINEAGE,
                       F.array(F.struct(*_SEEN.split(", "))).alias("history"))


def empty_students(records: DataFrame) -> DataFrame:
    """The table before anything was merged."""
    return _state(records.limit(0))


def _combined(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per student: the latest attributes, and one history entry per extract."""
    values = [c for c in rows.columns if c not in (*keys, *LINEAGE, "history")]
    merged = rows.groupBy(*keys).agg(
        F.max(F.struct(*LINEAGE, *values)).alias("latest"),
        F.array_sort(F.flatten(F.collect_list("history"))).alias("all"))
    # The last entry of an extraction time is the one from the largest file and line.
    following = lambda i: F.get(F.col("all"), i + 1)["extracted_at"]
    history = F.filter("all", lambda seen, i: ~seen["extracted_at"].eqNullSafe(following(i)))
    return merged.select(*keys, *[F.col("latest." + c).alias(c) for c in (*values, *LINEAGE)], history.alias("history"))


def merge_extracts(table: BucketTable, records: DataFrame) -> set[int]:
    """Merge the source files of ``records`` that the table doesn't know yet.

    A file is known by its name and number of different rows, as delivered files
    don't change. Returns the buckets that were rewritten.
    """
    lines = records.select("src_file", "src_line").distinct().groupBy("src_file").agg(F.count("*").alias("rows"))
    files = lines.select("src_file", F.concat_ws(":", "rows", "src_file").alias("note"))
    new = files.join(table.notes(), "note", "left_anti")
    if new.isEmpty():
        return set()
    # Re-deliveries are dropped by the maxima that follow.
    rows = records.join(new.select("src_file"), "src_file", "left_semi")
    return table.merge(_state(rows.select(*records.columns)), _combined, new.select("note"))


def current_students(students: DataFrame) -> DataFrame:
    """Each student's row from the latest extract, and the number of extracts seen."""
    values = [c for c in students.columns if c not in ("id_discente", "bucket", "history", *LINEAGE)]
    return students.select("id_discente", *values, *LINEAGE, F.size("history").cast("long").alias("n_extracts"))


def status_versions(students: DataFrame) -> DataFrame:
    """The status history as validity intervals, one row per version.

    Extracts in a row with the same status (null equal to null) are one version,
    which the next version closes.
    """
    before = lambda i: F.get(F.col("history"), i - 1)["status"]
    starts = F.filter("history", lambda seen, i: (i == 0) | ~seen["status"].eqNullSafe(before(i)))
    rows = students.select("id_discente", starts.alias("starts"))
    end = lambda i: F.get(F.col("starts"), i + 1)["extracted_at"]
    versions = F.transform("starts", lambda seen, i: F.struct(
        seen["status"].alias("status"), seen["extracted_at"].alias("valid_from"), end(i).alias("valid_to")))
    return (rows.select("id_discente", F.explode(versions).alias("v")).select("id_discente", "v.*")
            .withColumn("is_current", F.col("valid_to").isNull()))

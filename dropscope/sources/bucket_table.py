"""A stored table that changes are merged into by key, on plain Parquet.

Rows lie in buckets by a hash of their key. A merge reads and rewrites only
the buckets that its changes touch; each goes to a new folder, and one more
entry in the table's log then points to it. Readers follow the log, so they see
a merge whole or not at all, and a merge that fails half way leaves the table
as it was. Folders that no entry points to any more stay until someone who
knows that nobody reads them removes them.

One writer at a time may merge into a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "bucket int, version int, folder string, buckets int, notes array<string>"


class BucketTable:
    """A table below ``path`` with one row per ``key``.

    ``buckets`` counts for a new table only and defaults to the session's
    number of shuffle partitions. A bucket is rewritten by one task, so it
    should fit in an executor's share of disk and memory.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int | None = None) -> None:
        self._spark, self._path, self._key = spark, path, key
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _log(self) -> list:
        """The current entry of each bucket; at most as many rows as buckets."""
        try:
            log = self._spark.read.schema(LOG_SCHEMA).parquet(f"{self._path}/log")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        latest = log.where("bucket is not null").groupBy("bucket").agg(
            F.max(F.struct("version", "folder", "buckets")).alias("e"))
        return latest.select("bucket", "e.*").collect()

    def notes(self) -> DataFrame:
        """What merges noted about themselves, one row (note) each."""
        if not self._log():
            return self._spark.createDataFrame([], "note string")
        return self._spark.read.schema(LOG_SCHEMA).parquet(f"{self._path}/log").select(F.explode("notes").alias("note"))

    def read(self, buckets: set[int] | None = None) -> DataFrame | None:
        """The table, or some of its buckets; None while nothing is in them."""
        folders = [f"{e['folder']}/bucket={e['bucket']}" for e in self._log() if buckets is None or e["bucket"] in buckets]
        return self._spark.read.parquet(*sorted(folders)) if folders else None

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame, list[str]], DataFrame],
              notes: DataFrame | None = None) -> set[int]:
        """Merge rows with the table's columns; returns the numbers of the buckets written.

        ``combine`` turns all rows of a key, old and new, into one: it takes them
        and the columns to group by. ``notes`` (note) are kept with the log.
        """
        log = self._log()
        count = log[0]["buckets"] if log else self._buckets
        version = 1 + max((e["version"] for e in log), default=0)
        bucket = F.pmod(F.xxhash64(self._key), F.lit(count)).cast("int")
        touched = {r[0] for r in changes.select(bucket).distinct().collect()}
        if not touched:
            return touched
        old = self.read(touched)
        rows = changes if old is None else old.unionByName(changes)
        folder = f"{self._path}/data/{version:06d}-{uuid.uuid4().hex[:8]}"
        # Rows meet by bucket, which also brings each key together: one shuffle.
        dealt = rows.withColumn("bucket", bucket).repartition(count, "bucket")
        combine(dealt, ["bucket", self._key]).write.partitionBy("bucket").parquet(folder)
        entries = self._spark.createDataFrame([(b, version, folder, count, None) for b in sorted(touched)], LOG_SCHEMA)
        if notes is not None:
            entries = entries.unionAll(notes.agg(F.collect_list("note").alias("notes")).select(
                *[F.lit(None).cast(kind).alias(name) for name, kind in
                  (("bucket", "int"), ("version", "int"), ("folder", "string"), ("buckets", "int"))], "notes"))
        # One file, so that the merge becomes visible at once.
        entries.coalesce(1).write.mode("append").parquet(f"{self._path}/log")
        return touched

"""Reading input tables and cutting lineage with tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropscope.session import run_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Open ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a frame to a new folder in the shared work folder and read it back.

    Later steps then start from the files, so losing an executor costs no
    recomputation of what came before.
    """
    path = run_dir(frame.sparkSession, "llm", name)
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, parts: int,
                    held_out: int, rows: int) -> DataFrame:
    """At most ``rows`` labelled texts to learn from: columns (text, label).

    Rows whose ``crc32(doc_id) mod parts`` is ``held_out`` are never taken. The
    choice goes by a hash of doc_id, so it is the same in every run. A doc_id
    labelled more than once counts as 1 if any of its labels is 1.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
              .where(F.crc32(F.col("doc_id").cast("string")) % parts != held_out)
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # The sample has a fixed bound, so it may be sent to every task of the scan.
    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))

"""Continuous ingestion of landed CSV files.

The source is a streaming DataFrame of landing_files rows (file name,
folder, content bytes, arrival time). A file landed twice under the same
name is ingested once: the stream de-duplicates on the file name, whose
state holds one entry per file. Each micro-batch appends the accepted files'
cells in long form and the rejected files with their reason, both keyed by
batch id so a replay rewrites rather than repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dropscope.sources import landing
from dropscope.streaming import log_table


def start_landing_ingest(stream: DataFrame, path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    files = stream.dropDuplicates(["file_name"])

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            log_table.write_batch(landing.ingest_long(batch), batch_id, f"{path}/cells")
            log_table.write_batch(landing.rejected_files(batch), batch_id, f"{path}/rejected")
        finally:
            batch.unpersist()

    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    return log_table.read_all(spark, f"{path}/cells")


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    return log_table.read_all(spark, f"{path}/rejected")

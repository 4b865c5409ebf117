"""Exact ranks within groups that may be too large for one task.

A window partitioned by the group sorts a whole group in one task. Here the
rows are range-partitioned on (group, ordering) instead, so a large group
spreads over several contiguous partitions. Each partition counts its rows
per group; a running sum of those counts over earlier partitions gives each
(partition, group) its offset, and the final rank is the offset plus the
row's position inside its partition. The count table has at most one row per
(partition, group), a size set by the partition count, not by the data.

The partitioned rows are written once to the shared work folder. Counts and
positions are both taken from that table, so they always agree on where the
partitions were cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropscope.session import run_dir


def rank_within(df: DataFrame, group: str, order: Sequence[Column],
                num_partitions: int | None = None, name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``group``
    under ``order`` (which must make rows unique within a group)."""
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, F.col(group), *order)
              .withColumn("_part", F.spark_partition_id()))
    path = run_dir(spark, "ranking")
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    counts = ranged.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("_part", group,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part", group).orderBy(*order)
    positioned = ranged.withColumn("_local", F.row_number().over(local))
    offsets = offsets.withColumnRenamed("_part", "_opart").withColumnRenamed(group, "_ogroup")
    # Null-safe on the group so rows without a group are ranked as one group.
    on = (F.col("_part") == F.col("_opart")) & F.col(group).eqNullSafe(F.col("_ogroup"))
    joined = positioned.join(F.broadcast(offsets), on)
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_part", "_local", "_offset", "_opart", "_ogroup")

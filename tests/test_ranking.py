"""Distributed ranks equal window ranks, also for one very large group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from dropscope.operators.ranking import rank_within


def test_rank_within_matches_window(spark):
    # Made-up scores: group 1 holds most rows, group null forms its own group.
    rows = spark.range(5000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).when(F.col("id") % 10 < 9, F.lit(2))
        .alias("g"),
        (F.col("id") * 7919 % 1000 / 1000).alias("p"),
        F.col("id").cast("string").alias("k"))
    order = [F.desc("p"), F.col("k")]
    got = rank_within(rows, "g", order, num_partitions=7)
    want = rows.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(got.select("k", "rank").collect()) == sorted(want.select("k", "rank").collect())


def test_rank_within_keeps_other_columns(spark):
    # Made-up rows with columns that take no part in the order, so they must not change the ranks.
    rows = spark.range(20000).select(
        F.when(F.col("id") % 50 > 0, F.lit(1)).otherwise(2).alias("g"),
        F.md5(F.col("id").cast("string")).alias("p"), F.col("id").alias("k"),
        F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("note"))
    got = rank_within(rows, "g", [F.desc("p"), F.col("k")], num_partitions=9)
    want = rows.withColumn("rank", F.row_number().over(
        Window.partitionBy("g").orderBy(F.desc("p"), F.col("k"))))
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

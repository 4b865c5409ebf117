"""A CSV hand-off gives back every text as it was."""

from __future__ import annotations

from dropscope.session import run_dir
from dropscope.sources import csv_io


def test_round_trip_keeps_texts_exactly(spark):
    texts = [" padded ", "", None, "a;b", 'say "x"', "two\nlines", "\ttab", ";", '"', " "]
    rows = spark.createDataFrame([(i, t, 0.5 * i if t else None) for i, t in enumerate(texts)],
                                 "k int, t string, v double")
    path = run_dir(spark, "csv-test")
    csv_io.write_csv(rows.repartition(3), path)
    assert sorted(csv_io.read_csv(spark, path, rows.schema).collect()) == sorted(rows.collect())

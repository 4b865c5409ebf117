"""Monthly status counts survive changes dated in the future."""

from __future__ import annotations

import datetime as dt

from dropscope.session import run_dir
from dropscope.streaming import status_stream

SCHEMA = ("id_discente string, situacao string, data_alteracao_situacao string, "
          "recorded_at timestamp, src_file string, src_line long")


def test_future_change_closes_no_month(spark):
    # Made-up changes; the first batch holds one dated nine years ahead.
    batches = [[("a", "ATIVO", "2029-03-01", dt.datetime(2020, 3, 5)), ("b", "ATIVO", "2020-03-01", dt.datetime(2020, 3, 5))],
               [("c", "ATIVO", "2020-03-02", dt.datetime(2020, 3, 20))],
               [("d", "ATIVO", "2020-04-02", dt.datetime(2020, 4, 20))]]
    base = run_dir(spark, "monthly-test")
    for n, rows in enumerate(batches):
        spark.createDataFrame([(*r, f"f{n}", i) for i, r in enumerate(rows)], SCHEMA).write.mode("append").parquet(
            f"{base}/in")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{base}/in")
        status_stream.start_monthly_counts(stream, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    found = {(r["month"].isoformat(), r["changes"], r["students"])
             for r in status_stream.read_monthly_counts(spark, f"{base}/out").collect()}
    assert found == {("2029-03-01", 1, 1), ("2020-03-01", 2, 2), ("2020-04-01", 1, 1)}

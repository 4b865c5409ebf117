"""The merged student table against one pass over all extracts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dropscope.plans import student_store as store
from dropscope.plans import students as stu
from dropscope.session import run_dir
from dropscope.sources.bucket_table import BucketTable
from tests.records import students


def _rows(df):
    return sorted(map(str, df.collect()))


def _same(table, records):
    got = table.read()
    wanted = stu.current_students(records)
    assert _rows(store.current_students(got).select(*wanted.columns)) == _rows(wanted)
    wanted = stu.student_status_versions(records)
    assert _rows(store.status_versions(got).select(*wanted.columns)) == _rows(wanted)


def _table(spark, buckets=8):
    return BucketTable(spark, run_dir(spark, "test-students"), "id_discente", buckets)


@pytest.mark.parametrize("order", [1, -1])
def test_extracts_in_any_order_and_twice(spark, small, order):
    records = spark.read.parquet(f"{small}/student_records.parquet")
    files = sorted(r[0] for r in records.select("src_file").distinct().collect())[::order]
    table = _table(spark)
    third = -(-len(files) // 3)
    for at in range(0, len(files), third):
        assert store.merge_extracts(table, records.where(F.col("src_file").isin(files[:at + third])))
    _same(table, records)
    assert store.merge_extracts(table, records) == set()  # nothing new
    table.merge(store._state(records), store._combined)  # and forced again
    _same(table, records)


def test_a_merge_rewrites_only_touched_buckets(spark):
    """Made-up students; the second file holds one of them, with a new status."""
    first = [{"id_discente": f"D{i}", "status": "ATIVO"} for i in range(60)]
    later = {"id_discente": " d7 ", "status": "TRANCADO", "src_file": "b.csv", "extracted_at": dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)}
    records = students(spark, first)
    table = _table(spark)
    assert len(store.merge_extracts(table, records)) == 8
    files = set(table.read().inputFiles())
    everything = records.unionByName(students(spark, [later, later]))
    assert len(store.merge_extracts(table, everything)) == 1
    assert len(files & set(table.read().inputFiles())) == len(files) - 1
    _same(table, everything)
    versions = store.status_versions(table.read()).where("id_discente = 'd7'").orderBy("valid_from").collect()
    assert [(v["status"], v["is_current"]) for v in versions] == [("ATIVO", False), ("TRANCADO", True)]
    assert versions[0]["valid_to"] == versions[1]["valid_from"]


def test_dates_with_fractions_of_seconds(spark):
    from dropscope.functions.dates import parse_change_date
    texts = {"2019-03-04 10:48:43.000000": dt.date(2019, 3, 4), "2019-03-04 10:48:43.5 ": dt.date(2019, 3, 4),
             "2019-03-04 10:48:43": dt.date(2019, 3, 4), "2019-03-04 10:48:43.": None, "2019-03-04 10:48": None,
             "2019-02-30 10:48:43.1": None, "04/03/2019": dt.date(2019, 3, 4)}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_change_date("t")).collect()
    assert dict(map(tuple, got)) == texts

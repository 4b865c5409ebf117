"""The clean and the quarantine table against the rows they were split from."""

from __future__ import annotations

from pyspark.sql import functions as F

from dropscope.plans import enrolments
from dropscope.sources.tables import read_table


def test_split_keeps_every_row_once(spark, small, tmp_path):
    rows = read_table(spark, small, "enrolment_rows")
    students = read_table(spark, small, "student_records")
    path = str(tmp_path / "split")
    enrolments.split_enrolments(rows, students, path)
    written = spark.read.parquet(path)
    assert written.select(*rows.columns).exceptAll(rows).isEmpty()
    assert written.count() == rows.count()
    assert written.where(F.col("valid") != F.col("reason").isNull()).isEmpty()
    assert 0 < written.where("not valid").count() < written.count()


def test_typed_columns_on_request_equal_the_full_table(spark, small):
    rows = read_table(spark, small, "enrolment_rows")
    columns = ["id_discente", "categoria", "media_final"]
    narrow = enrolments.distinct_typed_enrolments(rows, columns)
    whole = enrolments.distinct_typed_enrolments(rows).select(*columns)
    assert narrow.columns == columns
    assert narrow.exceptAll(whole).isEmpty() and whole.exceptAll(narrow).isEmpty()

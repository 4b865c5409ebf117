"""Approximate jobs against exact brute-force answers over the same tables.

The distinct-student estimate must lie within 5% of the exact count (within 2
below 40 students); each reported grade quartile must be a grade of its
course whose rank lies within 1% of the group size (at least one rank) of
the exact rank ceil(q * n).
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from dropscope import jobs
from dropscope.functions.text import normalize_key
from dropscope.plans.reference_sql import ALL_ENROLMENTS, WS
from dropscope.plans.sections import approx_students_per_section


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not present")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for name in ("enrolment_rows", "sections"):
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


def test_students_per_section_estimate_within_bounds(spark, duck, folder):
    exact = {r[0]: (r[1], r[2]) for r in duck.execute(f"""
        SELECT id_turma, count(*), count(DISTINCT lower(trim(discente, {WS})))
        FROM enrolment_rows WHERE id_turma IS NOT NULL GROUP BY id_turma""").fetchall()}
    got = jobs.approx_students_per_section(spark, folder).collect()
    assert {r["id_turma"] for r in got} == set(exact)
    for r in got:
        rows, students = exact[r["id_turma"]]
        assert r["rows"] == rows
        allowed = 2 if students < 40 else 0.05 * students
        assert abs(r["students_approx"] - students) <= allowed, (r, students)


def test_small_sections_take_small_sketches(spark, folder):
    """Sketches of full size for each section, as columns of a hash table, would fill a task's memory."""
    plan = jobs.approx_students_per_section(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan


def test_sections_without_any_key_have_no_students(spark):
    rows = spark.createDataFrame([(1, None), (1, " "), (2, "D1"), (2, " d1 "), (None, "D2")], "id_turma long, discente string")
    got = {tuple(r) for r in approx_students_per_section(rows).collect()}
    exact = {(r[0], r[1], r[2]) for r in rows.where("id_turma is not null").select("id_turma", normalize_key("discente").alias("k"))
             .groupBy("id_turma").agg(F.count("*"), F.count_distinct("k")).collect()}
    assert got == exact


def test_grade_quartiles_are_grades_of_nearby_rank(spark, duck, folder):
    grades: dict = {}
    for course, grade in duck.execute(f"""
            WITH {ALL_ENROLMENTS}
            SELECT s.course_id, t.media_final FROM typed t
            JOIN sections s ON t.id_turma = s.id_turma
            WHERE t.media_final IS NOT NULL""").fetchall():
        grades.setdefault(course, []).append(grade)
    got = jobs.approx_grade_quantiles_by_course(spark, folder).collect()
    assert {r["course_id"] for r in got} == set(grades)
    for r in got:
        values = sorted(grades[r["course_id"]])
        n = len(values)
        assert r["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks, (r, name)
            assert min(abs(rank - target) for rank in ranks) <= slack, (r, name, target)

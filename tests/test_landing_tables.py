"""Landed CSV ingest over the whole landing table against a brute-force parse.

Every landed file is parsed independently with Python's ``csv`` module
(';' separators, '"' quoting with doubled quotes), headers stripped and
lower-cased with the first of repeated names winning, the enrolment key
spelled ``discente`` aligned to ``id_discente``, empty fields null, and
files with a non-empty field beyond the header rejected.
"""

from __future__ import annotations

import csv
import io
import os

import duckdb
import pytest

from dropscope import jobs

JOBS = {
    "dados_pessoais_discentes": jobs.landing_students_ingest,
    "matriculas": jobs.landing_enrolments_ingest,
    "situacao_discentes": jobs.landing_status_ingest,
}


def _expected(files, folder, columns):
    rows = []
    for file_name, file_folder, content in files:
        name = file_name[len(folder) + 1:] if file_name.startswith(folder + "/") else ""
        if file_folder != folder or not name.endswith(".csv") or "/" in name:
            continue
        try:
            text = bytes(content).decode("utf-8")
        except UnicodeDecodeError:
            continue
        records = list(csv.reader(io.StringIO(text, newline=""), delimiter=";",
                                  quotechar='"', doublequote=True))
        if not records:
            continue
        header = [h.strip().lower() for h in records[0]]
        header = ["id_discente" if h == "discente" else h for h in header]
        position = {}
        for i, h in enumerate(header):
            position.setdefault(h, i)
        body = records[1:]
        if any(v != "" for rec in body for v in rec[len(header):]):
            continue
        for line_no, rec in enumerate(body, start=2):
            cells = [rec[position[c]] if c in position and position[c] < len(rec) else None
                     for c in columns]
            rows.append((file_name, line_no, *[v if v != "" else None for v in cells]))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("folder", sorted(JOBS))
def test_ingest_matches_brute_force_parse(spark, data_dir, scale, folder):
    base = os.path.join(data_dir, scale)
    path = os.path.join(base, "landing_files.parquet")
    files = duckdb.sql(
        f"SELECT file_name, folder, content FROM read_parquet('{path}')").fetchall()
    got_df = JOBS[folder](spark, base)
    columns = [c for c in got_df.columns if c not in ("file_name", "line_no")]
    want = _expected(files, folder, columns)
    got = sorted((tuple(r) for r in got_df.select("file_name", "line_no", *columns).collect()),
                 key=repr)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_header_variants_match_brute_force(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    path = os.path.join(base, "landing_files.parquet")
    files = duckdb.sql(f"SELECT file_name, folder, content, received_at "
                       f"FROM read_parquet('{path}')").fetchall()
    groups: dict = {}
    for file_name, folder, content, received in files:
        name = file_name[len(folder) + 1:] if file_name.startswith(folder + "/") else ""
        if not name.endswith(".csv") or "/" in name:
            continue
        try:
            text = bytes(content).decode("utf-8")
        except UnicodeDecodeError:
            continue
        header = text.split("\n", 1)[0]
        header = header[:-1] if header.endswith("\r") else header
        names = next(csv.reader([header], delimiter=";", quotechar='"'), [])
        entry = groups.setdefault((folder, header), [0, received, received,
                                                     [n.strip().lower() for n in names]])
        entry[0] += 1
        entry[1] = min(entry[1], received)
        entry[2] = max(entry[2], received)
    variants = jobs.landing_header_variants(spark, base).collect()
    got = {(r["folder"], r["header"]): r for r in variants}
    assert set(got) == set(groups)
    for key, (files_n, first, last, columns) in groups.items():
        r = got[key]
        assert r["files"] == files_n
        assert list(r["columns"]) == columns
        assert r["first_received"].timestamp() == pytest.approx(first.timestamp())
        assert r["last_received"].timestamp() == pytest.approx(last.timestamp())

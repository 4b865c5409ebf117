"""Landed CSV files: alignment by header name, rejection and parsing rules.

Every file below is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from dropscope.sources import landing

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _files(spark, files):
    rows = [(name, name.split("/")[0], content, T0 + dt.timedelta(hours=i))
            for i, (name, content) in enumerate(files)]
    return spark.createDataFrame(rows, "file_name string, folder string, content binary, "
                                       "received_at timestamp")


STATUS = "situacao_discentes"


def test_columns_align_by_name_and_missing_columns_are_null(spark):
    files = _files(spark, [
        (f"{STATUS}/a.csv", b"id_discente;situacao\nd1;ATIVO\n"),
        (f"{STATUS}/b.csv", b" Situacao ;ID_DISCENTE;ano_alteracao_situacao\r\nCANCELADO;d2;2019\r\n"),
    ])
    got = sorted(tuple(r) for r in landing.ingest_folder(files, STATUS).collect())
    assert got == [(f"{STATUS}/a.csv", 2, "d1", "ATIVO", None, None, None),
                   (f"{STATUS}/b.csv", 2, "d2", "CANCELADO", "2019", None, None)]


def test_quotes_short_rows_and_repeated_headers(spark):
    content = ('id_discente;situacao;SITUACAO;ano_alteracao_situacao\n'
               '"a;b";"say ""hi""";second;2020\n'
               'd3\n').encode()
    files = _files(spark, [(f"{STATUS}/q.csv", content)])
    got = sorted(tuple(r)[2:] for r in landing.ingest_folder(files, STATUS).collect())
    assert got == [("a;b", 'say "hi"', "2020", None, None), ("d3", None, None, None, None)]


def test_rejections_and_reasons(spark):
    files = _files(spark, [
        (f"{STATUS}/ok.csv", b"id_discente;situacao\nd1;ATIVO\n"),
        (f"{STATUS}/extra.csv", b"id_discente;situacao\nd1;ATIVO;x\n"),
        (f"{STATUS}/empty_extra.csv", b"id_discente;situacao\nd1;ATIVO;\n"),
        (f"{STATUS}/latin.csv", "id_discente;situacao\nd1;CONCLUÍDO\n".encode("latin-1")),
        (f"{STATUS}/notes.txt", b"id_discente;situacao\nd1;ATIVO\n"),
        (f"{STATUS}/antigos/old.csv", b"id_discente;situacao\nd1;ATIVO\n"),
        (f"{STATUS}/header_only.csv", b"id_discente;situacao\n"),
    ])
    rejected = {r["file_name"].split("/")[-1]: r["reason"]
                for r in landing.rejected_files(files).collect()}
    assert rejected == {"extra.csv": "extra_field", "latin.csv": "encoding",
                        "notes.txt": "not_csv", "old.csv": "not_csv"}
    ingested = {r["file_name"].split("/")[-1] for r in landing.ingest_folder(files, STATUS).collect()}
    assert ingested == {"ok.csv", "empty_extra.csv"}


def test_key_alias_and_long_form(spark):
    files = _files(spark, [("matriculas/m.csv", b"Discente;id_turma\nd1;7\n")])
    wide = landing.ingest_folder(files, "matriculas").first()
    assert (wide["id_discente"], wide["id_turma"]) == ("d1", "7")
    long = sorted((r["column"], r["value"]) for r in landing.ingest_long(files).collect())
    assert long == [("id_discente", "d1"), ("id_turma", "7")]


def test_header_variants_keep_exact_spelling(spark):
    files = _files(spark, [
        (f"{STATUS}/a.csv", b"id_discente;situacao\nd1;A\n"),
        (f"{STATUS}/b.csv", b"ID_DISCENTE;situacao\r\nd1;A\r\n"),
        (f"{STATUS}/c.csv", b"id_discente;situacao\n"),
    ])
    got = sorted((r["header"], r["files"], tuple(r["columns"]))
                 for r in landing.header_variants(files).collect())
    assert got == [("ID_DISCENTE;situacao", 1, ("id_discente", "situacao")),
                   ("id_discente;situacao", 2, ("id_discente", "situacao"))]


def test_csv_round_trip_keeps_separators_and_quotes(spark, tmp_path):
    from dropscope.sources import csv_io
    df = spark.createDataFrame([("a;b", 1), ('say "hi"', 2)], "t string, n int")
    path = str(tmp_path / "out")
    csv_io.write_csv(df, path)
    with pytest.raises(AnalysisException):  # what lies at the path is never replaced
        csv_io.write_csv(df.limit(0), path)
    back = csv_io.read_csv(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == [("a;b", 1), ('say "hi"', 2)]

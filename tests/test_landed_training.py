"""The training table from landed files equals the one from record tables with the same rows."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

from pyspark.sql import functions as F

from dropscope import jobs
from dropscope.plans import features as feat
from dropscope.session import run_dir
from dropscope.sources import landing

FOLDERS = {"student_records": ("dados_pessoais_discentes", landing.STUDENT_COLUMNS, "extracted_at"),
           "enrolment_rows": ("matriculas", landing.ENROLMENT_COLUMNS, None),
           "status_changes": ("situacao_discentes", landing.STATUS_COLUMNS, "recorded_at")}
START = dt.datetime(2024, 1, 1)


def _csv(columns, rows, rng):
    """A CSV text with its columns in any order and in mixed case."""
    order = rng.sample(range(len(columns)), len(columns))
    out = io.StringIO()
    writer = csv.writer(out, delimiter=";", lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow([rng.choice([str.upper, str.title, str])(columns[i]) + rng.choice(["", " "]) for i in order])
    for row in rows:
        writer.writerow([rng.choice(["", "NA", "#N/A"]) if row[i] is None else row[i] for i in order])
    return out.getvalue().encode()


def test_landed_rows_give_the_same_training_table(spark, small):
    rng, tables, landed = random.Random(1), {}, []
    for name, (folder, columns, arrival) in FOLDERS.items():
        raw = [c.replace("id_discente", "discente") if name == "enrolment_rows" else c for c in columns]
        table = spark.read.parquet(f"{small}/{name}.parquet")
        rows = [tuple(r) for r in table.select(*raw).distinct().orderBy(*raw).collect()]
        parts = [rows[i::4] for i in range(4)]
        records = []
        for i, part in enumerate(parts):
            file, received = f"{folder}/part{i}.csv", START + dt.timedelta(days=i)
            landed.append((file, folder, _csv(raw, part, rng), received))
            records += [(*row, received, file, line) for line, row in enumerate(part, 2)]
        types = dict(table.dtypes)
        schema = ", ".join([*(f"{c} {types[c]}" for c in raw), "arrived timestamp", "src_file string", "src_line long"])
        tables[name] = spark.createDataFrame(records, schema).withColumnRenamed("arrived", arrival or "arrived")
    landed += [("matriculas/bad.csv", "matriculas", b"discente;id_turma\nx;1;extra\n", START),
               ("matriculas/old/part.csv", "matriculas", b"discente;id_turma\nx;1\n", START)]
    rng.shuffle(landed)
    base = run_dir(spark, "test-landed")
    spark.createDataFrame(landed, "file_name string, folder string, content binary, received_at timestamp").write.parquet(
        f"{base}/landing_files.parquet")
    unknown = F.lit(None).cast("string")
    wanted = feat.training_table(tables["student_records"].withColumn("id_curso", F.lit(None).cast("long")),
                                 tables["enrolment_rows"].withColumns({"ano": unknown, "periodo": unknown}), tables["status_changes"])
    got = jobs.landed_training_table(spark, base)
    assert got.dtypes == wanted.dtypes
    rows = sorted(map(tuple, got.collect()))
    assert len(rows) > 50 and rows == sorted(map(tuple, wanted.collect()))


def test_line_breaks_inside_quotes(spark):
    texts = ['a;b\n"x\ny";1\r\n"say ""hi""\n\nthere";"2"', 'a;b\n5" pipe;1\n6" pipe;2', 'a\n""\nb']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", landing.split_lines(F.col("t")))
    assert dict(map(tuple, rows.collect())) == {
        0: ["a;b", '"x\ny";1', '"say ""hi""\n\nthere";"2"'], 1: ["a;b", '5" pipe;1', '6" pipe;2'], 2: ["a", '""', "b"]}
    fields = spark.createDataFrame([('"x;\ny";1',)], "t string").select(F.transform(landing.split_fields(F.col("t")), landing.unquote)).first()[0]
    assert fields == ["x;\ny", "1"]

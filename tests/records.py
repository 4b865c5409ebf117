"""Builders for small record tables with the production schemas.

All rows built with these helpers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

STUDENT_SCHEMA = (
    "id_discente string, nivel_ensino string, status string, sexo string, raca string, "
    "ano_nascimento string, ano_ingresso string, periodo_ingresso string, cotista string, "
    "estado_origem string, cidade_origem string, estado string, municipio string, "
    "bairro string, id_curso bigint, curso string, forma_ingresso string, tipo_cota string, "
    "descricao_tipo_cota string, extracted_at timestamp, src_file string, src_line bigint")
ENROLMENT_SCHEMA = (
    "discente string, id_turma bigint, descricao string, media_final string, "
    "numero_total_faltas string, reposicao string, ano string, periodo string, "
    "src_file string, src_line bigint")
STATUS_SCHEMA = (
    "id_discente string, situacao string, ano_alteracao_situacao string, "
    "periodo_alteracao_situacao string, data_alteracao_situacao string, "
    "recorded_at timestamp, src_file string, src_line bigint")

EXTRACT = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _names(schema: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in schema.split(",")]


def frame(spark, schema: str, rows: list[dict]):
    names = _names(schema)
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def students(spark, rows):
    filled = []
    for i, r in enumerate(rows):
        filled.append({"extracted_at": EXTRACT, "src_file": "dados/alunos.csv",
                       "src_line": i + 2, **r})
    return frame(spark, STUDENT_SCHEMA, filled)


def enrolments(spark, rows):
    filled = []
    for i, r in enumerate(rows):
        filled.append({"ano": "2018", "periodo": "1", "src_file": "matriculas/m.csv",
                       "src_line": i + 2, **r})
    return frame(spark, ENROLMENT_SCHEMA, filled)


def status_changes(spark, rows):
    filled = []
    for i, r in enumerate(rows):
        filled.append({"recorded_at": EXTRACT, "src_file": "situacao/s.csv",
                       "src_line": i + 2, **r})
    return frame(spark, STATUS_SCHEMA, filled)

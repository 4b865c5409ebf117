"""The training table on a hand-worked example.

Each student exercises one rule: key normalisation, a section counted under
two outcomes, first absence count in file order, a missing term part counted
as its own period, accented keywords, sections without id, and the five
reasons a student leaves the training set.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from dropscope.plans import features, status, students as stu
from tests import records

STUDENTS = [
    dict(id_discente=" A1 ", nivel_ensino="GRADUAÇÃO", status="ATIVO", sexo="F", raca="Parda",
         ano_nascimento="2000", ano_ingresso="2018", periodo_ingresso="1", cotista="t"),
    dict(id_discente="a2", nivel_ensino=" graduação ", status="Cancelado", sexo="M",
         raca="Branca", ano_nascimento="1990", ano_ingresso="2010", periodo_ingresso="2",
         cotista="", curso="X"),
    dict(id_discente="a3", nivel_ensino="GRADUAÇÃO", status="DESISTÊNCIA", sexo="M",
         raca="Preta", ano_nascimento="1995", ano_ingresso="2015", periodo_ingresso="1",
         cotista=" F ", curso="X"),
    dict(id_discente="a4", nivel_ensino="MESTRADO", status="ATIVO", sexo="F", raca="Parda",
         ano_nascimento="1992", ano_ingresso="2016", periodo_ingresso="1", cotista="f"),
    dict(id_discente="a5", nivel_ensino="GRADUAÇÃO", status="ATIVO", sexo="F", raca="Parda",
         ano_nascimento="1999", ano_ingresso="2017", periodo_ingresso="1", cotista="f"),
    dict(id_discente="a6", nivel_ensino="GRADUAÇÃO", status="ATIVO", sexo="M", raca="Parda",
         ano_nascimento="1988", ano_ingresso="2009", periodo_ingresso="1", cotista="f"),
    dict(id_discente="a7", nivel_ensino="GRADUAÇÃO", status="ATIVO", sexo="m", raca="Parda",
         ano_nascimento="1998", ano_ingresso="2016", periodo_ingresso="1", cotista="f"),
    dict(id_discente="a8", nivel_ensino="GRADUAÇÃO", status="ATIVO", sexo="F", raca="Parda",
         ano_nascimento="n/d", ano_ingresso="2016", periodo_ingresso="1", cotista="f"),
]

ENROLMENTS = [
    dict(discente="A1", id_turma=10, descricao="APROVADO", media_final="8,0",
         numero_total_faltas=None, reposicao="False"),
    dict(discente="A1", id_turma=10, descricao="APROVADO", media_final="8,0",
         numero_total_faltas="4", reposicao="True"),
    dict(discente="A1", id_turma=10, descricao="REPROVADO", media_final="3,5",
         numero_total_faltas="9", reposicao="False"),
    dict(discente="A1", id_turma=11, descricao="DISPENSADO", media_final="5,0",
         numero_total_faltas="2", reposicao="False"),
    dict(discente="a2", id_turma=10, descricao="TRANCADO"),
    dict(discente="a2", id_turma=12, descricao="INDEFERIDO", reposicao="False"),
    dict(discente="a3", id_turma=13, descricao="DESISTÊNCIA", media_final="x",
         numero_total_faltas="1", reposicao="False"),
    dict(discente="a3", id_turma=14, descricao="", media_final="7,0",
         numero_total_faltas="0", reposicao="False"),
    dict(discente="a3", id_turma=None, descricao="APROVADO", media_final="9,0",
         numero_total_faltas="5", reposicao="True"),
    *[dict(discente=k, id_turma=10, descricao="APROVADO", media_final="9,0",
           numero_total_faltas="0", reposicao="False") for k in ("a4", "a6", "a7", "a8", "zz")],
]

STATUS = [
    dict(id_discente="a1", situacao="Ativo", ano_alteracao_situacao="2018",
         periodo_alteracao_situacao="1", data_alteracao_situacao="2018-02-01"),
    dict(id_discente="a1", situacao=" Concluído ", ano_alteracao_situacao="2018",
         periodo_alteracao_situacao="2", data_alteracao_situacao="2018-12-01"),
    dict(id_discente="a1", situacao="Ativo", ano_alteracao_situacao="2018",
         periodo_alteracao_situacao="1", data_alteracao_situacao="2018-03-01"),
    dict(id_discente="a2", situacao="Desistência", ano_alteracao_situacao="2012",
         periodo_alteracao_situacao=None, data_alteracao_situacao=None),
    dict(id_discente="a2", situacao="Ativo", ano_alteracao_situacao="2012",
         periodo_alteracao_situacao="1", data_alteracao_situacao="2012-02-01"),
]

EXPECTED = [
    ("a1", "F", "Parda", 2000, 2018, 1, 1, 25, 2, 2, 0, 0, 1, 0, 6.12, 6.0, 1, 2, 0),
    ("a2", "M", "Branca", 1990, 2010, 2, 0, 35, 2, 0, 1, 0, 0, 1, 0.0, 0.0, 0, 2, 1),
    ("a3", "M", "Preta", 1995, 2015, 1, 0, 30, 2, 0, 0, 2, 0, 0, 8.0, 1.0, 1, 0, 0),
]


def _tables(spark):
    return (records.students(spark, STUDENTS), records.enrolments(spark, ENROLMENTS),
            records.status_changes(spark, STATUS))


def test_training_table_matches_hand_worked_rows(spark):
    s, e, st = _tables(spark)
    got = features.training_table(s, e, st).orderBy("id_discente").collect()
    assert [tuple(r) for r in got] == EXPECTED
    assert tuple(features.training_table(s, e, st).columns) == features.TRAINING_COLUMNS


def test_repeated_source_rows_count_once(spark):
    s, e, st = _tables(spark)
    doubled = e.unionByName(e)
    got = features.training_table(s, doubled, st.unionByName(st)).orderBy("id_discente")
    assert [tuple(r) for r in got.collect()] == EXPECTED


def test_result_does_not_depend_on_partitioning(spark):
    s, e, st = _tables(spark)
    got = features.training_table(s.repartition(5), e.repartition(7, "src_line"),
                                  st.repartition(3)).orderBy("id_discente")
    assert [tuple(r) for r in got.collect()] == EXPECTED


def test_latest_status_prefers_missing_date(spark):
    s, _, st = _tables(spark)
    latest = {r["id_discente"]: r["situacao"]
              for r in status.latest_status_per_student(st, s).collect()}
    assert latest == {"a1": "CONCLUIDO", "a2": "DESISTENCIA"}


def test_newer_extract_supersedes_older(spark):
    import datetime as dt
    old = dict(STUDENTS[0], status="CANCELADO",
               extracted_at=dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc))
    s = records.students(spark, [old, STUDENTS[0]])
    label = stu.dropout_label(s).collect()
    assert [(r["id_discente"], r["aluno_evadio"]) for r in label] == [("a1", 0)]
    current = stu.current_students(s).first()
    assert current["n_extracts"] == 2


def test_plan_has_no_python_udf_or_expand(spark):
    s, e, st = _tables(spark)
    plan = features.training_table(s, e, st)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Expand" not in plan

"""Next-term dropout examples and exact AUC, on made-up rows and on a test table."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from dropscope import jobs
from dropscope.plans import enrolments as enr
from dropscope.plans import next_term
from dropscope.plans import status as st
from dropscope.plans import students as stu
from tests.records import enrolments, status_changes, students


def test_examples_know_only_the_past(spark):
    """One made-up student fails in 2018.1, is suspended in 2018.2 and drops out in 2019.2."""
    records = students(spark, [{"id_discente": "D1", "nivel_ensino": "GRADUAÇÃO", "ano_ingresso": "2018", "periodo_ingresso": "1",
                                "ano_nascimento": "2000", "status": "CANCELADO"}])
    rows = enrolments(spark, [
        {"discente": "D1", "id_turma": i, "descricao": outcome, "ano": year, "periodo": term, "media_final": grade}
        for i, (outcome, year, term, grade) in enumerate([
            ("REPROVADO", "2018", "1", "2,0"), ("APROVADO", "2018", "1", "8,0"), ("APROVADO", "2019", "1", "9,0"),
            ("APROVADO", "2019", "2", "9,0"), ("APROVADO", "2020", "1", "9,0")])])
    changes = status_changes(spark, [
        {"id_discente": "D1", "situacao": s, "ano_alteracao_situacao": y, "periodo_alteracao_situacao": t, "recorded_at": dt.datetime(2021, 1, 1)}
        for s, y, t in (("TRANCADO", "2018", "2"), ("CANCELADO", "2019", "2"), ("Cancelado", "2020", "1"))])
    got = next_term.next_term_examples(stu.student_cohort(records), enr.cohort_enrolment_rows(rows, records),
                                       st.cohort_status_rows(changes, records)).orderBy("ano", "term").collect()
    assert [(r["ano"], r["term"], r["aluno_evadio"]) for r in got] == [(2018, 1, 0), (2019, 1, 1)]
    columns = ("failed", "cum_failed", "cum_mean", "suspensions", "terms_skipped", "terms_since_admission", "idade", "mean_change")
    assert [tuple(round(r[c], 2) for c in columns) for r in got] == [(1, 1, 5, 0, 0, 0, 18, 0), (0, 1, 6.33, 1, 1, 2, 19, 4)]


def test_later_terms_are_predicted(spark, medium):
    got = jobs.next_term_dropout_model(spark, medium).collect()
    assert {r["ano"] for r in got} <= {2022, 2023, 2024} and len(got) >= 6
    assert all(0 <= r["dropouts"] <= r["examples"] for r in got)
    print([(r["ano"], r["periodo"], r["examples"], r["dropouts"], r["auc"]) for r in got])
    weighted = sum(r["auc"] * r["dropouts"] for r in got if r["dropouts"]) / sum(r["dropouts"] for r in got)
    assert weighted > 0.55

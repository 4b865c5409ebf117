"""Record linkage on hand-made forms; all people are invented."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dropscope.plans import linkage
from tests.records import students

SCHEMA = "form_id long, id_discente string, nome string, nome_mae string, data_nascimento date, documento_hash string, submitted_at timestamp"
DAY = dt.date(1994, 5, 8)


def _forms(spark, small, rows):
    """The rows beside a test table's forms, from which chance and the learned rates follow."""
    made = spark.createDataFrame([(10**9 + i, *row, dt.datetime(2020, 1, 1)) for i, row in enumerate(rows)], SCHEMA)
    return spark.read.parquet(f"{small}/registration_forms.parquet").unionByName(made)


def test_hand_made_pairs(spark, small):
    rows = [
        ("Da1", "Ágata Boaventura Quixote", "Wanda Boaventura", DAY, "h1"),
        (" da2", "AGATA BOAVENTURA  NUNES", "WANDA BOAVENTURA", DAY, None),                      # new surname
        ("Db1", "Odilon Xisto Peçanha", "Yara Xisto", DAY, None),
        ("Db2", "ODILON XISTO PECANHA", None, dt.date(1994, 8, 5), None),                        # day and month swapped
        ("Db3", "ODILON XISTO PEÇANHA", "Yara Xisto", None, None),                         # no date, combining accent
        ("Dc1", "Ursula Kepler Zanetti", "Olga Kepler", DAY, "h3"),
        ("Dc2", "Bruna Kepler Zanetti", "Olga Kepler", dt.date(1997, 2, 1), "h4"),               # her sister
        *[(f"Dz{i}", f"{name} Tavora Ximenes", f"Mae{i} Tavora", dt.date(1980 + i, 1, 1 + i), "zeros")
          for i, name in enumerate(("Abel", "Bento", "Ciro", "Dario", "Elmo", "Fausto"))],        # share a number of zeros
        ("Dn", "", None, None, None), (" ", " ", "", DAY, None)]
    got = linkage.same_person_candidates(_forms(spark, small, rows)).collect()
    made = {r[0].strip().lower() for r in rows}
    pairs = {(r["id_discente"], r["other_id"]) for r in got if r["id_discente"] in made or r["other_id"] in made}
    assert pairs == {("da1", "da2"), ("db1", "db2"), ("db1", "db3")}  # db2 and db3 have the name alone in common


def test_people_are_found_without_their_id_number(spark, medium):
    """Pairs that share a number are found again once all numbers are hidden."""
    forms = spark.read.parquet(f"{medium}/registration_forms.parquet")
    known = (linkage.compared_fields(forms).where("id_number is not null").select("id_number", "id_discente").distinct())
    pairs = {tuple(r) for r in known.alias("a").join(known.alias("b"), "id_number")
             .where("a.id_discente < b.id_discente").select("a.id_discente", "b.id_discente").collect()}
    blind = linkage.same_person_candidates(forms.withColumn("documento_hash", F.lit(None).cast("string"))).collect()
    found = {(r["id_discente"], r["other_id"]) for r in blind}
    assert len(pairs) > 50 and len(pairs & found) >= 0.95 * len(pairs)


def test_names_are_cleaned_once(spark, small):
    """What counts the fields reads written rows, so that it doesn't clean the names of all forms again."""
    forms = spark.read.parquet(f"{small}/registration_forms.parquet")
    read = linkage.compared_fields(forms).inputFiles()
    assert read and not set(read) & set(forms.inputFiles())


def test_returns_need_a_later_admission(spark):
    row = lambda key, year, term, status="CANCELADO", course=1, level="GRADUAÇÃO": {
        "id_discente": key, "ano_ingresso": year, "periodo_ingresso": term, "status": status, "id_curso": course, "nivel_ensino": level}
    records = students(spark, [
        row("a", "2012", "1"), row("a2", "2015", "1", "ATIVO", 7), row("a3", " 2014 ", "2", "ATIVO", 8, "MESTRADO"),
        row("b", "2012", "1"), row("b2", "2012", "1", "ATIVO"), row("c", "n/d", "1"), row("c2", "2013", "1", "ATIVO"),
        row("d", "2012", "2"), row("d2", "x", "1", "ATIVO"), row("e", "2013", "1", "ATIVO")])
    pairs = spark.createDataFrame([("a", "a2"), ("a", "a3"), ("b", "b2"), ("c", "c2"), ("d", "d2")], "id_discente string, other_id string")
    got = {r[0]: tuple(r)[1:] for r in linkage.dropout_returns(records, pairs).collect()}
    assert got == {"a": (1, True, "a3", 8), "b": (1, False, None, None), "c": (1, None, None, None), "d": (1, False, None, None)}


def test_learned_rates_on_counted_patterns():
    """A hundred pairs that agree throughout among a million that do so by chance alone."""
    chance = {f: {o: 0.001 for o in outcomes} | {"differ": 0.99} for f, outcomes in linkage.FIELDS.items()}
    same, other = tuple("agree" for _ in linkage.FIELDS), tuple("differ" for _ in linkage.FIELDS)
    rates, share = linkage.learned_rates([(same, 100.0), (other, 5000.0)], chance, 1e6)
    assert share == pytest.approx(1e-4, rel=0.01) and all(r["agree"] > 0.99 for r in rates.values())
    assert linkage.probability(same, rates, chance, share) > 0.999 > 1e-6 > linkage.probability(other, rates, chance, share)

"""Column expressions: stripping, folding, number, date and flag parsing."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from dropscope.functions import dates, text


def _one(spark, expr, values, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_strip_removes_unicode_white_space(spark):
    got = _one(spark, text.strip("s"), ["\t a 　", " b ", None, "c"])
    assert got == ["a", "b", None, "c"]


def test_normalize_key(spark):
    assert _one(spark, text.normalize_key("s"), [" D2019\t", "d2019 "]) == ["d2019", "d2019"]


def test_fold_ascii_matches_nfkd_per_character(spark):
    samples = [" Concluído ", "ﬁm ½ №", "œuvre", "ÀÉÎÕÜ ç", "Ⅻ", "plain", None]
    expected = [None if s is None else
                unicodedata.normalize("NFKD", s.strip().upper()).encode("ascii", "ignore").decode()
                for s in samples]
    assert _one(spark, text.fold_status("s"), samples) == expected


def test_categorize_outcome_first_rule_wins(spark):
    values = ["APROVADO POR MÉDIA", " reprovado por faltas", "TRANCADO", "DESISTÊNCIA",
              "DESISTENCIA", "INDEFERIDO", "MATRICULADO", None, "DISPENSADO", ""]
    assert _one(spark, text.categorize_outcome("s"), values) == [
        "aprovada", "reprovada", "trancada", "outros", "trancada", "indeferido", "outros",
        "outros", "aprovada", "outros"]


def test_parse_number(spark):
    values = ["7,5", " 7.5", "1.234,5", "x", "-", "", "+3", ".5", "12.0", None]
    assert _one(spark, text.parse_number("s", decimal_comma=True), values) == [
        7.5, 7.5, None, None, None, None, 3.0, None, 12.0, None]
    assert _one(spark, text.parse_number("s"), ["7,5", "12", "12.0"]) == [None, 12.0, 12.0]


def test_parse_int(spark):
    assert _one(spark, text.parse_int("s"), [" 1999", "1999.0", "n/d", None, "99999999999"]) == [
        1999, None, None, None, None]


def test_flags(spark):
    assert _one(spark, text.true_text_flag("s"), ["True", "true", "False", None]) == [1, 0, 0, 0]
    assert _one(spark, text.t_text_flag("s"), ["t", " T ", "true", "f", None]) == [1, 1, 0, 0, 0]
    assert _one(spark, text.dropout_flag("s"), [
        "CANCELADO - ABANDONO", "cancelado ", "DESISTÊNCIA", "DESISTENCIA", None, "ATIVO"]) == [
        1, 1, 0, 1, 0, 0]


def test_parse_change_date(spark):
    values = ["2012-02-03", " 2012-02-03 10:11:12", "03/02/2012 ", "2012-02-30", "2012-2-3",
              "2012-02-03 25:00:00", None]
    d = dt.date(2012, 2, 3)
    assert _one(spark, dates.parse_change_date("s"), values) == [d, d, d, None, None, None, None]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)],
                               "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = df.select(dates.utc_date("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.date(2020, 1, 1)


def test_rounding_is_half_even_on_scaled_value(spark):
    from dropscope.plans.features import round2
    got = _one(spark, round2(F.col("x")), [6.125, 1.015, 2.5, 0.0], "x double")
    assert got == [6.12, 1.01, 2.5, 0.0]


def test_folding_looks_for_long_expansions_in_few_texts(spark):
    """Only texts that aren't ASCII after the first step are searched for the many characters that expand."""
    assert _one(spark, text.fold_ascii("s"), ["ASCII", "Concluído", "ﬁm", "\U0001f600ﬁ", "\U0001f600", None]) == [
        "ASCII", "Concluido", "fim", "fi", "", None]
    assert text.fold_ascii("s")._jc.toString().count("x00-") > 1

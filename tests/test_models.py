"""Model jobs: split, preparation and invariants of the fitted models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dropscope import jobs
from dropscope.plans import features as feat
from dropscope.plans import model as mdl
from tests.records import enrolments

LABEL = feat.LABEL


@pytest.fixture(scope="module")
def training(spark, medium):
    return jobs.training_table(spark, medium)


@pytest.fixture(scope="module")
def fitted(spark, medium):
    return jobs.fitted_dropout_model(spark, medium)


def _test_rows(training):
    return mdl.split_sides(training)[1]


def test_split_is_a_key_hash(training):
    sides = mdl.train_test_split(training)
    again = mdl.train_test_split(training.repartition(7))
    assert sorted(sides.collect()) == sorted(again.collect())
    share = sides.where(F.col("split") == "test").count() / sides.count()
    assert 0.12 < share < 0.28


def test_scaler_uses_population_deviation_on_train_rows(spark, medium, training):
    stats = {r["feature"]: r for r in jobs.standard_scale(spark, medium).collect()}
    assert set(stats) == set(mdl.MODEL_FEATURES)
    train = mdl.split_sides(training)[0]
    direct = train.agg(F.avg("idade"), F.stddev_pop("idade")).first()
    assert stats["idade"]["mean"] == pytest.approx(direct[0])
    assert stats["idade"]["std_pop"] == pytest.approx(direct[1])
    assert all(r["scale"] > 0 for r in stats.values())


def test_balanced_weights(spark, medium, training):
    weights = {r[LABEL]: r for r in jobs.balanced_class_weights(spark, medium).collect()}
    total = sum(r["n"] for r in weights.values())
    for r in weights.values():
        assert r["weight"] == pytest.approx(total / (len(weights) * r["n"]))


def test_category_codes_follow_code_point_order(spark, medium):
    codes = jobs.label_encode_categories(spark, medium).collect()
    for feature in ("sexo", "raca"):
        mine = sorted((r["code"], r["value"]) for r in codes if r["feature"] == feature)
        assert [v for _, v in mine] == sorted(v for _, v in mine)
        assert [c for c, _ in mine] == list(range(len(mine)))


def test_predictions_cover_exactly_the_test_keys(spark, medium, training, fitted):
    preds = jobs.dropout_predictions(spark, medium)
    keys = {r[0] for r in preds.select("id_discente").collect()}
    assert keys == {r[0] for r in _test_rows(training).select("id_discente").collect()}
    bad = preds.where((F.col("probability") < 0) | (F.col("probability") > 1)
                      | (F.col("prediction") != (F.col("probability") > 0.5).cast("int")))
    assert bad.count() == 0


def test_forest_beats_rule_on_test_rows(spark, medium, training, fitted):
    report = {(r["metric"], r["class"]): r["value"]
              for r in jobs.dropout_model(spark, medium).collect()}
    test = _test_rows(training)
    rule = test.agg(F.avg(((F.col("disciplina_reprovada") > F.col("disciplina_aprovada"))
                           .cast("int") == F.col(LABEL)).cast("double"))).first()[0]
    assert report[("accuracy", None)] >= rule - 0.02
    assert report[("support", "0")] + report[("support", "1")] == test.count()


def test_feature_importance_sums_to_one(spark, medium, fitted):
    rows = jobs.feature_importance(spark, medium).orderBy("rank").collect()
    assert {r["feature"] for r in rows} == set(mdl.MODEL_FEATURES)
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0, abs=1e-6)
    values = [r["importance"] for r in rows]
    assert values == sorted(values, reverse=True)


def test_accuracy_by_year_weights_back_to_overall(spark, medium, fitted):
    per_year = jobs.model_accuracy_by_admission_year(spark, medium).collect()
    overall = {(r["metric"], r["class"]): r["value"]
               for r in jobs.dropout_model(spark, medium).collect()}[("accuracy", None)]
    weighted = sum(r["rows"] * r["accuracy"] for r in per_year) / sum(r["rows"] for r in per_year)
    assert weighted == pytest.approx(overall, abs=1e-9)


def test_logistic_regression_beats_majority(spark, medium, training):
    report = {(r["metric"], r["class"]): r["value"]
              for r in jobs.dropout_logistic_regression(spark, medium).collect()}
    test = _test_rows(training)
    positives = test.where(F.col(LABEL) == 1).count() / test.count()
    assert report[("accuracy", None)] >= max(positives, 1 - positives)


def test_risk_ranks_follow_probability(spark, medium, fitted):
    scores = jobs.active_student_risk_scores(spark, medium).collect()
    by_course = {}
    for r in scores:
        by_course.setdefault(r["id_curso"], []).append(r)
    for rows in by_course.values():
        ranked = sorted(rows, key=lambda r: r["course_rank"])
        assert [r["course_rank"] for r in ranked] == list(range(1, len(rows) + 1))
        probs = [r["probability"] for r in ranked]
        assert probs == sorted(probs, reverse=True)
    watch = jobs.course_risk_watchlist(spark, medium).collect()
    assert all(r["course_rank"] <= 10 for r in watch)
    expected = sum(min(10, len(rows)) for rows in by_course.values())
    assert len(watch) == expected


def test_precision_recall_grid_matches_brute_force(spark, medium, fitted):
    predictions = jobs.dropout_predictions(spark, medium).collect()
    grid = sorted(jobs.precision_recall_by_threshold(spark, medium).collect(),
                  key=lambda r: r["threshold"])
    assert [r["threshold"] for r in grid] == pytest.approx([0.05 * i for i in range(1, 20)])
    positives = sum(1 for p in predictions if p[LABEL] == 1)
    for r in grid:
        flagged = [p for p in predictions if p["probability"] >= r["threshold"]]
        true_pos = sum(1 for p in flagged if p[LABEL] == 1)
        assert r["flagged"] == len(flagged)
        assert r["true_pos"] == true_pos
        assert r["precision"] == pytest.approx(true_pos / len(flagged) if flagged else 0.0)
        assert r["recall"] == pytest.approx(true_pos / positives if positives else 0.0)
    assert all(a["flagged"] >= b["flagged"] and a["recall"] >= b["recall"]
               for a, b in zip(grid, grid[1:]))


def test_contributions_add_up_to_the_probability(spark, medium, fitted):
    rows = jobs.per_student_explanations(spark, medium).toPandas()
    assert len(rows) and (rows["probability"] >= 0.5).all()
    for _, one in rows.groupby("id_discente"):
        assert sorted(one["feature"]) == sorted(fitted.model.features)
        total = one["mean_probability"].iloc[0] + one["contribution"].sum()
        assert abs(total - one["probability"].iloc[0]) < 1e-9
        assert one.sort_values("rank")["contribution"].abs().is_monotonic_decreasing


def _reads(frame, table):
    return any(f"/{table}.parquet" in file for file in frame.inputFiles())


def test_scaler_reads_the_written_training_table(spark, medium):
    assert not _reads(jobs.standard_scale(spark, medium), "enrolment_rows")


def test_early_warning_model_trains_on_written_rows(spark, medium, monkeypatch):
    class Trained(Exception):
        pass

    def train(training, rows, *_, **__):
        assert not _reads(rows, "enrolment_rows")
        raise Trained

    monkeypatch.setattr(mdl, "train_model", train)
    with pytest.raises(Trained):
        jobs.early_warning_model(spark, medium)

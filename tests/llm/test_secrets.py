"""Secret scan: patterns against their plain forms, the network on made-up findings it hasn't seen."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dropscope.llm import secrets

SCHEMA = "doc_id long, text string, spans string, n_hex int"
PLAIN = [re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|"""
                    r"""[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
         re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")]


@pytest.fixture(scope="module")
def model(spark):
    return secrets.train(secrets.labelled_findings(spark))


def _by_patterns(text):
    found = [(m.start(), kind, m.end()) for kind, pattern in enumerate(PLAIN) for m in pattern.finditer(text)
             if len(m[int(kind == 0)]) >= (8, 16, 32)[kind]]
    return sorted(found)


def test_pattern_spans_match_the_plain_patterns():
    """Random strings of pieces that patterns are made of; none is a real credential."""
    rng = np.random.default_rng(0)
    pieces = ["password", "PassWd", "ſecret", "secret", "Token", "toKen", "api_key", "apikey", "AKIA", "ABCDEFGH", "0123", "é",
              "deadbeef", "deadbeefdeadbeef", ":", "=", " ", '"', "'", "\n", "/", "x", "."]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces, rng.integers(1, 14)))
        assert secrets.find_candidates(text)[0] == _by_patterns(text), text


def test_network_finds_new_secrets_and_spares_other_strings(model):
    rows = secrets._made_up_findings(1500, seed=91)
    scores = secrets.probabilities(secrets.windows_of([r[0] for r in rows], [(i, r[1], r[2]) for i, r in enumerate(rows)]), model)
    limits = np.array([model.thresholds[int(secrets._is_hex_like(r[0][r[1]:r[2]]))] for r in rows])
    found, labels = scores >= limits, np.array([r[3] for r in rows], bool)
    assert found[labels].mean() >= 0.95 and found[~labels].mean() <= 0.02
    assert abs(scores.mean() - labels.mean()) < 0.05  # calibrated


def test_slopes_match_differences(model):
    """The slopes that training follows are those of the loss."""
    rows = secrets._made_up_findings(6, seed=2)
    w, labels = secrets.windows_of([r[0] for r in rows], [(i, r[1], r[2]) for i, r in enumerate(rows)]), np.array([r[3] for r in rows])

    def loss(m):
        p = secrets._sigmoid((secrets.pooled(w, m) @ m.output).astype(float))
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    rng = np.random.default_rng(1)
    weights = [rng.normal(0, 0.3, x.shape) for x in model[:3]]
    start = secrets.SecretModel(*weights, *model[3:])
    for part, slope in enumerate(secrets._gradients(w, labels, start)):
        step = rng.normal(0, 1, weights[part].shape) * 1e-3
        up, down = (loss(secrets.SecretModel(*[x + sign * step if i == part else x for i, x in enumerate(weights)], *model[3:]))
                    for sign in (1, -1))
        assert (up - down) / 2 == pytest.approx((slope * step).sum(), rel=0.05, abs=1e-5)


def test_secrets_in_a_table(spark, model):
    """Null, empty, repeated and very long texts; the keys are made up."""
    key = "q7_Zr81kfTx0LmW3bVn5Yc9HsPd2uJg"
    texts = [None, "", f"Authorization: Bearer {key} é", "token = 'abcdefgh1'", "token = 'abcdefgh1'", "a1" * 200_000, "plain words " * 20_000]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r["f"] for r in docs.select("doc_id", secrets.secrets(F.col("text"), model).alias("f")).collect()}
    assert got[2]["spans"] == f"other:22:{22 + len(key)}" and got[2]["n_other"] == 1
    assert got[3] == got[4] and got[3]["n_assign"] == 1 and got[3]["spans"] == "assign:0:18"
    assert got[3]["base_sha256"] == hashlib.sha256(b"assign:0:18").hexdigest()
    assert got[0]["spans"] == got[1]["spans"] == got[6]["spans"] == ""
    assert docs.limit(0).select(secrets.secrets(F.col("text"), model)).count() == 0

"""Text quality scores from a factorisation machine.

A text becomes hashed words, structure statistics (shares of capitals,
symbols, digits, repeated and distinct words ...) and its sizes. The machine
adds a weight for each feature and a low-rank weight for each pair of them;
the sum over all pairs costs linear time through

    sum_{i<j} <v_i, v_j> x_i x_j = 1/2 sum_f ((sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2)

Only the text enters a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropscope.llm.tables import labelled_sample
from dropscope.llm.textbatch import chunks, look_up, sums, words_of

WORD_BUCKETS = 4096
#: Upper limits of the bins that a share between 0 and 1 falls into.
SHARE_BINS = np.array([0.0, 0.01, 0.03, 0.08, 0.2, 0.4, 0.7])
BINS = 16
STATISTICS = ("capitals", "symbols", "digits", "symbol_ends", "symbol_words",
              "repeated_words", "distinct_words", "line_breaks", "word_length", "words")
FEATURES = WORD_BUCKETS + BINS * len(STATISTICS)
#: Most labelled texts that a model is fitted on.
TRAINING_ROWS = 12_000


class Features(NamedTuple):
    """Sparse features of several texts: one entry per text and feature."""

    text: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    texts: int


class QualityModel(NamedTuple):
    """Bias, linear weights and factors of a fitted machine."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray


def features_of(texts: list) -> Features:
    """Features of each text; an empty or null text has statistics but no words."""
    w = words_of(texts)
    n = len(w.text_start) - 1
    words = np.bincount(w.text, minlength=n).astype(float)
    some = np.maximum(words, 1)
    bounds = w.text_start
    alnum = look_up("isalnum", w.codes)
    space = (w.codes == 32) | ((w.codes >= 9) & (w.codes <= 13))
    visible = np.maximum(sums(~space, bounds), 1)
    per_word = lambda flag: np.bincount(w.text, weights=flag, minlength=n)
    last_symbol = ~alnum[w.end - 1] & ~np.isin(w.codes[w.end - 1], [44, 46])
    one_symbol = last_symbol & (w.end - w.start == 1)
    repeated = np.zeros(len(w.text), bool)
    repeated[1:] = (w.hashes[1:] == w.hashes[:-1]) & (w.text[1:] == w.text[:-1])
    bucket = (w.hashes >> np.uint64(52)).astype(np.int64)
    key, first, count = np.unique(w.text * WORD_BUCKETS + bucket, return_index=True, return_counts=True)
    entry_text = w.text[first] if len(first) else np.zeros(0, np.int64)
    distinct = np.bincount(entry_text, minlength=n)
    shares = [sums(w.codes != w.lower, bounds) / visible, sums(~alnum & ~space, bounds) / visible,
              sums((w.codes >= 48) & (w.codes <= 57), bounds) / visible,
              per_word(last_symbol) / some, per_word(one_symbol) / some, per_word(repeated) / some,
              distinct / np.maximum(np.minimum(words, WORD_BUCKETS), 1),
              (sums(w.codes == 10, bounds) - 1) / some]
    bins = [np.searchsorted(SHARE_BINS, s) for s in shares]
    bins += [np.minimum(visible / some, BINS - 1).astype(int),
             np.minimum(np.log2(words + 1), BINS - 1).astype(int)]
    offsets = WORD_BUCKETS + BINS * np.arange(len(STATISTICS))
    stats = (np.stack(bins, axis=1) + offsets).ravel()
    return Features(np.concatenate([entry_text, np.repeat(np.arange(n), len(STATISTICS))]),
                    np.concatenate([key % WORD_BUCKETS, stats]),
                    np.concatenate([count / some[entry_text], np.full(len(stats), len(STATISTICS) ** -0.5)]), n)


def _interactions(f: Features, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """The raw score of each text, and its factor sums."""
    total = lambda values: np.bincount(f.text, weights=values, minlength=f.texts)
    score = model.bias + total(model.weights[f.feature] * f.value)
    factor_sums = np.empty((f.texts, model.factors.shape[1]))
    for k in range(model.factors.shape[1]):
        part = model.factors[f.feature, k] * f.value
        factor_sums[:, k] = total(part)
        score += 0.5 * (factor_sums[:, k] ** 2 - total(part ** 2))
    return score, factor_sums


def probabilities(f: Features, model: QualityModel) -> np.ndarray:
    """Probability of label 1 for each text."""
    return 1 / (1 + np.exp(-np.clip(_interactions(f, model)[0], -30, 30)))


def fit(f: Features, labels: np.ndarray, factors: int = 8, epochs: int = 12, rate: float = 0.1,
        decay: float = 1e-5, batch: int = 128, seed: int = 7) -> QualityModel:
    """Fit by adaptive stochastic gradients on the logistic loss.

    Without both labels among the rows there is nothing to learn: the model is
    then the share of label 1 (one half without rows).
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    rng = np.random.default_rng(seed)
    model = QualityModel(float(np.log(share / (1 - share))), np.zeros(FEATURES),
                         rng.normal(0, 0.05, (FEATURES, factors)))
    if len(np.unique(labels)) < 2:
        return model._replace(factors=np.zeros((FEATURES, factors)))
    order = np.argsort(f.text, kind="stable")
    feature, value = f.feature[order], f.value[order]
    bounds = np.searchsorted(f.text[order], np.arange(f.texts + 1))
    bias, bias_seen = model.bias, 1e-8
    seen, factor_seen = np.full(FEATURES, 1e-8), np.full((FEATURES, factors), 1e-8)
    for _ in range(epochs):
        shuffled = rng.permutation(f.texts)
        for at in range(0, f.texts, batch):
            rows = shuffled[at:at + batch]
            sizes = bounds[rows + 1] - bounds[rows]
            text = np.repeat(np.arange(len(rows)), sizes)
            entry = np.arange(sizes.sum()) + np.repeat(bounds[rows] - np.cumsum(sizes) + sizes, sizes)
            part = Features(text, feature[entry], value[entry], len(rows))
            score, factor_sums = _interactions(part, model._replace(bias=bias))
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[rows]) / len(rows)
            push = error[text] * part.value
            gather = lambda v: np.bincount(part.feature, weights=v, minlength=FEATURES)
            slope = gather(push) + decay * model.weights
            seen += slope ** 2
            model.weights[:] -= rate * slope / np.sqrt(seen)
            for k in range(factors):
                own = model.factors[part.feature, k] * part.value
                slope = gather(push * (factor_sums[text, k] - own)) + decay * model.factors[:, k]
                factor_seen[:, k] += slope ** 2
                model.factors[:, k] -= rate * slope / np.sqrt(factor_seen[:, k])
            bias_seen += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(bias_seen)
    return model._replace(bias=float(bias))


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS,
          parts: int = 5, held_out: int = 0) -> QualityModel:
    """Fit on at most ``rows`` labelled texts; see ``labelled_sample`` for the choice.

    Executors turn the texts into features; only those of the bounded sample
    reach the driver.
    """
    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in chunks(frame["text"].tolist()):
                f = features_of(frame["text"].iloc[part].tolist())
                order = np.argsort(f.text, kind="stable")
                cuts = np.searchsorted(f.text[order], np.arange(1, f.texts))
                yield pd.DataFrame({
                    "label": frame["label"].iloc[part].to_numpy(),
                    "feature": [x.astype(np.int16).tobytes() for x in np.split(f.feature[order], cuts)],
                    "value": [x.astype(np.float32).tobytes() for x in np.split(f.value[order], cuts)]})

    sample = labelled_sample(documents, labels, "quality", parts, held_out, rows)
    found = sample.mapInPandas(extract, "label int, feature binary, value binary").toPandas()
    found = found.sort_values(["label", "feature", "value"], ignore_index=True)  # the same model in every run
    sizes = found["feature"].str.len().to_numpy(dtype=np.int64) // 2
    joined = lambda column, kind: np.frombuffer(b"".join(found[column]), kind)
    f = Features(np.repeat(np.arange(len(found)), sizes), joined("feature", np.int16).astype(np.int64),
                 joined("value", np.float32).astype(float), len(found))
    return fit(f, found["label"].to_numpy(dtype=float))


def score(text: Column, model: QualityModel) -> Column:
    """The quality of a text between 0 and 1; null and empty texts get one too."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        texts = texts.tolist()
        return pd.Series(np.concatenate(
            [np.zeros(0), *(probabilities(features_of(texts[part]), model) for part in chunks(texts))]))

    return scored.asNondeterministic()(text)

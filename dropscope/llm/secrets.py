"""Secrets in texts: fixed patterns, and a character network for the rest.

The patterns find assigned passwords and tokens, access key ids and long
hexadecimal strings. A small convolutional network reads every other long run
of key-like characters together with what surrounds it, and adds those that
look like credentials. It is trained on labelled findings; its scores are
calibrated on findings that it hasn't seen, and the thresholds are the strictest
that still find the wanted share of these.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "other")
#: Code points before and after a candidate that are read with it.
BEFORE, AFTER = 24, 8
WIDTH, FILTERS = 5, 24
#: Share of the labelled secrets that the thresholds keep.
RECALL = 0.98

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ASSIGN_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
# Runs that can hold a key: at least 16 of these characters, one of them a digit.
_RUN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}")
_DIGIT = re.compile(r"[0-9]")
_HEX_LIKE = re.compile(r"[0-9a-fA-F.=-]+")


def find_candidates(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """(start, kind, end) of each pattern match by start, and the spans of all other runs that can hold a key."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _ASSIGN_NAMES):
        found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    runs = [m.span() for m in _RUN.finditer(text) if _DIGIT.search(m[0])]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found.sort()
    if not found or not runs:
        return found, runs
    starts = np.array([s for s, _, _ in found])
    # A kind's matches don't overlap, but those of two kinds may, so the furthest end counts.
    ends = np.maximum.accumulate([e for _, _, e in found])
    last = np.searchsorted(starts, [e for _, e in runs], "left") - 1
    return found, [run for run, i in zip(runs, last, strict=True) if i < 0 or ends[i] <= run[0]]


# --- made-up findings to learn from ------------------------------------------

_PLACES = ("set {} in the shell", "Authorization: Bearer {}", "the key is {} for now", 'client_key: "{}"', "pwd {} works",
           "login with {} today", "export CREDENTIAL={}", "auth {}", "{}", "use {}, then restart", "signing key\n{}\n")
_PLAIN_PLACES = ("see {} for more", "file {} is missing", "{}", "in {} they met", "open {} first", "version {} is out",
                 "order {}, two parts", "the id {} was given", "called {} at noon", "<a href=\"{}\">", "line\n{}\nline")
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_MIXED = _LETTERS + _LETTERS.upper() + "0123456789"


def _made_up_findings(number: int, seed: int) -> list[tuple[str, int, int, int]]:
    """(text, start, end, secret) of invented keys and of harmless strings of the same lengths."""
    rng = np.random.default_rng(seed)
    some = lambda letters, low, high=None: "".join(rng.choice([*letters], rng.integers(low, (high or low) + 1)))
    digits = lambda low, high=None: some("0123456789", low, high)
    word = lambda: some("aeiou" + _LETTERS, 2, 9)
    words = lambda mark, low, high: mark.join(word() for _ in range(rng.integers(low, high + 1)))
    keys: list[Callable[[], str]] = [
        lambda: some(_MIXED, 20, 44), lambda: some(_MIXED + "+/", 38, 60) + "=" * int(rng.integers(0, 3)),
        lambda: f"{some(_LETTERS, 2, 5)}_{some(_MIXED, 24, 40)}", lambda: f"{some(_LETTERS, 2, 4)}-{some(_MIXED, 20, 48)}",
        lambda: f"{some(_LETTERS, 2, 3)}_{word()}_{some(_MIXED, 20, 32)}",
        lambda: f"{some(_LETTERS, 4)}-{digits(10, 12)}-{some(_MIXED, 20, 28)}",
        lambda: ".".join(some(_MIXED + "_-", size) for size in (24, 60, 43)),
        lambda: some("0123456789ABCDEF", 32, 64), lambda: some("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 20, 40)]
    harmless: list[Callable[[], str]] = [
        lambda: digits(16, 40), lambda: "-".join(digits(3, 5) for _ in range(5)),
        lambda: "-".join(some("0123456789abcdef", n) for n in (8, 4, 4, 4, 12)),
        lambda: f"20{digits(2)}-0{digits(1)}-1{digits(1)}T10.{digits(2)}.{digits(6)}",
        lambda: f"{words('/', 3, 6)}{digits(1, 4)}.{word()}", lambda: f"www.{words('.', 2, 3)}/{digits(4)}/{words('-', 2, 6)}",
        lambda: f"{words('_', 3, 5)}_{digits(1, 3)}", lambda: f"{words('-', 3, 6)}-{digits(4)}",
        lambda: "".join(word().title() for _ in range(4)) + digits(1, 3), lambda: words("", 4, 7) + digits(1, 2),
        lambda: f"{word()}-{digits(1)}.{digits(1, 2)}.{digits(1)}-{words('.', 2, 3)}",
        lambda: some("=-._", 1) * int(rng.integers(12, 40)) + digits(1, 3) + some("=-._", 1) * 5,
        lambda: f"{word()}.{digits(1, 3)}=={words('=', 2, 4)}"]
    rows = []
    for i in range(number):
        secret = i % 2
        made = (keys, harmless)[1 - secret]
        value = made[i // 2 % len(made)]()
        if len(value) < 16 or not _DIGIT.search(value):
            value += digits(16)
        # Harmless strings stand in plain places, and at times where a key would.
        place = rng.choice(_PLACES if secret or rng.random() < 0.2 else _PLAIN_PLACES)
        before = f"{words(' ', 0, 5)} {place[:place.index('{}')]}"
        rows.append((before + value + place[place.index("{}") + 2:] + f" {words(' ', 0, 3)}",
                     len(before), len(before) + len(value), secret))
    return rows


def labelled_findings(spark: SparkSession, number: int = 4000, seed: int = 5) -> DataFrame:
    """Made-up findings as a table (text, start, end, secret)."""
    return spark.createDataFrame(_made_up_findings(number, seed), "text string, start int, end int, secret int")


# --- the network --------------------------------------------------------------

_LETTER_CODES = 97  # printable characters of ASCII, and one for all others


class SecretModel(NamedTuple):
    """A convolution over characters, pooled within a candidate and around it, and a logistic output."""

    filters: np.ndarray      # place in the filter x character x filter
    bias: np.ndarray         # filter
    output: np.ndarray       # pooled value; the last one is constant
    calibration: np.ndarray  # slope and shift of the logit
    thresholds: np.ndarray   # for candidates of other characters, and of hexadecimal ones


class Windows(NamedTuple):
    """Candidates with their surroundings, one after the other, as character codes."""

    codes: np.ndarray   # with WIDTH - 1 more at the end
    owner: np.ndarray   # 2 * window, and one more for characters of the candidate
    windows: int


def windows_of(texts: list[str], spans: list[tuple[int, int, int]]) -> Windows:
    """Windows of spans (index of the text, start, end)."""
    parts, sizes = [], []
    for i, start, end in spans:
        low = max(0, start - BEFORE)
        parts.append(" " * (BEFORE - start + low) + texts[i][low:end + AFTER].ljust(end - low + AFTER))
        sizes += [BEFORE, end - start, AFTER]
    raw = np.frombuffer("".join([*parts, " " * (WIDTH - 1)]).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(2 * np.arange(len(spans)), 3) + np.tile([0, 1, 0], len(spans))
    return Windows(np.where((raw >= 32) & (raw < 127), raw - 32, 96), np.repeat(owner, sizes), len(spans))


def _convolved(codes: np.ndarray, model: SecretModel) -> np.ndarray:
    count = len(codes) - WIDTH + 1
    total = np.tile(model.bias, (count, 1))
    for k in range(WIDTH):
        total += model.filters[k, codes[k:k + count]]
    return np.maximum(total, 0, out=total)


def pooled(w: Windows, model: SecretModel, step: int = 50_000) -> np.ndarray:
    """Per window the greatest value of each filter around and within the candidate, and its mean within it."""
    most, total = np.zeros((2, 2 * w.windows, FILTERS), model.filters.dtype)
    for at in range(0, len(w.owner), step):
        owner = w.owner[at:at + step]
        values = _convolved(w.codes[at:at + len(owner) + WIDTH - 1], model)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        # The characters before and after a candidate are two runs of one owner.
        np.maximum.at(most, owner[starts], np.maximum.reduceat(values, starts))
        np.add.at(total, owner[starts], np.add.reduceat(values, starts))
    size = np.bincount(w.owner, minlength=2 * w.windows)[1::2, None]
    return np.hstack([most[0::2], most[1::2], total[1::2] / size, np.ones((w.windows, 1), most.dtype)])


def _logits(w: Windows, model: SecretModel) -> np.ndarray:
    return pooled(w, model) @ model.output


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def probabilities(w: Windows, model: SecretModel) -> np.ndarray:
    """Calibrated probability that each window holds a secret."""
    slope, shift = model.calibration
    return _sigmoid(slope * _logits(w, model) + shift)


def _gradients(w: Windows, labels: np.ndarray, model: SecretModel) -> list[np.ndarray]:
    """Slopes of the mean logistic loss by filters, bias and output."""
    values = _convolved(w.codes, model)
    features = pooled(w, model)
    error = (_sigmoid(features @ model.output) - labels) / len(labels)
    push = np.zeros_like(values)
    inside = (w.owner & 1).astype(bool)
    window = w.owner >> 1
    starts = np.flatnonzero(np.diff(w.owner, prepend=-1))
    size = np.bincount(window[inside], minlength=w.windows)
    push[inside] = (error / size)[window[inside], None] * model.output[2 * FILTERS:3 * FILTERS]
    for part, chosen in enumerate((~inside, inside)):
        # A greatest value passes its error on to where it was reached, in equal shares.
        most = features[:, part * FILTERS:(part + 1) * FILTERS]
        reached = (values == most[window]) & chosen[:, None] & (values > 0)
        places = np.zeros_like(most)
        np.add.at(places, window[starts], np.add.reduceat(reached, starts, dtype=most.dtype))
        push += reached * (error[:, None] / np.maximum(places, 1))[window] * model.output[part * FILTERS:(part + 1) * FILTERS]
    push *= values > 0
    shown = np.eye(_LETTER_CODES, dtype=np.float32)[w.codes]
    filters = np.stack([shown[k:k + len(push)].T @ push for k in range(WIDTH)])
    return [filters, push.sum(axis=0), features.T @ error]


def fit(texts: list[str], spans: list[tuple[int, int, int]], labels: np.ndarray,
        epochs: int = 8, rate: float = 0.01, batch: int = 64, seed: int = 3) -> SecretModel:
    """Fit on three fifths of the findings; calibrate and choose thresholds on the rest.

    Without both labels there is nothing to learn, and the model adds nothing.
    """
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.1, (WIDTH, _LETTER_CODES, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
               rng.normal(0, 0.1, 3 * FILTERS + 1).astype(np.float32)]
    model = SecretModel(*weights, np.array([1.0, 0.0]), np.full(2, 2.0))
    order = rng.permutation(len(labels))
    own, rest = np.split(order, [3 * len(order) // 5])
    if any(len(np.unique(labels[part])) < 2 for part in (own, rest)):
        return model
    moment, spread = ([np.zeros_like(w) for w in weights] for _ in range(2))
    steps = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(own), max(1, len(own) // batch)):
            steps += 1
            slopes = _gradients(windows_of(texts, [spans[i] for i in rows]), labels[rows], model)
            for weight, slope, m, s in zip(weights, slopes, moment, spread, strict=True):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope ** 2 - s)
                weight -= rate * (m / (1 - 0.9 ** steps)) / (np.sqrt(s / (1 - 0.999 ** steps)) + 1e-8)
    w, wanted = windows_of(texts, [spans[i] for i in rest]), labels[rest]
    logits = _logits(w, model).astype(float)
    calibration = np.array([1.0, 0.0])
    both = np.stack([logits, np.ones(len(logits))])
    for _ in range(50):  # Newton steps; the small constant keeps the slope finite if the labels separate
        p = _sigmoid(calibration @ both)
        curve = (both * (p * (1 - p) + 1e-3)) @ both.T + 1e-2 * np.eye(2)
        calibration -= np.linalg.solve(curve, both @ (p - wanted) + 1e-2 * (calibration - [1, 0]))
    model = model._replace(calibration=calibration)
    found = probabilities(w, model)
    alike = np.array([_is_hex_like(texts[i][s:e]) for i, s, e in (spans[k] for k in rest)])
    return model._replace(thresholds=np.array([strictest(found[alike == kind], wanted[alike == kind]) for kind in (0, 1)]))


def strictest(scores: np.ndarray, labels: np.ndarray, recall: float = RECALL) -> float:
    """The highest threshold that still finds the share ``recall`` of label 1.

    It lies halfway to the next lower score of label 0, as new findings may score a bit lower.
    """
    hits = np.sort(scores[labels == 1])
    if not len(hits):
        return 0.5
    least = hits[int((1 - recall) * len(hits))]
    below = scores[(labels == 0) & (scores < least)]
    return float((least + (below.max() if len(below) else 0)) / 2)


def _is_hex_like(value: str) -> bool:
    return _HEX_LIKE.fullmatch(value) is not None


def train(labelled: DataFrame) -> SecretModel:
    """Fit on a small labelled table (text, start, end, secret) of at most some thousand rows, which the driver reads."""
    rows = sorted(tuple(r) for r in labelled.select("text", "start", "end", "secret").na.drop().collect())
    return fit([r[0] for r in rows], [(i, r[1], r[2]) for i, r in enumerate(rows)],
               np.array([r[3] for r in rows], np.float32))


def find(texts: list, model: SecretModel) -> list[tuple[list, list]]:
    """For each text its pattern spans (start, kind, end), and these with what the network adds."""
    texts = [t or "" for t in texts]
    base, spans = [], []
    for i, text in enumerate(texts):
        found, runs = find_candidates(text)
        base.append(found)
        for start, end in runs:
            # A full stop or dash at either end belongs to the sentence.
            core = text[start:end].strip(".-")
            start = text.index(core, start)
            if len(core) >= 16:
                spans.append((i, start, start + len(core)))
    more: list[list] = [[] for _ in texts]
    for at in range(0, len(spans), 2000):
        part = spans[at:at + 2000]
        for (i, start, end), p in zip(part, probabilities(windows_of(texts, part), model), strict=True):
            if p >= model.thresholds[int(_is_hex_like(texts[i][start:end]))]:
                more[i].append((start, KINDS.index("other"), end))
    return [(found, sorted(found + added)) for found, added in zip(base, more, strict=True)]


def written(spans: list[tuple[int, int, int]]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


RESULT = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_other long"


def secrets(text: Column, model: SecretModel) -> Column:
    """A struct with the counts of pattern spans by kind, their digest, all spans, and how many the network adds.

    Spans go by start, then by kind as in KINDS; positions count code points.
    A null text counts as an empty one and has no spans.
    """
    @F.pandas_udf(RESULT)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for base, spans in find(texts.tolist(), model):
            counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
            digest = hashlib.sha256(written(base).encode()).hexdigest()
            rows.append((*counts, digest, written(spans), len(spans) - len(base)))
        return pd.DataFrame(rows, columns=[part.split()[0] for part in RESULT.split(", ")])

    return scan.asNondeterministic()(text)

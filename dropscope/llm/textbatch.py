"""Helpers for operators that read whole texts in Arrow batches.

A Spark task hands its texts over in batches; these functions turn a batch
into flat numpy arrays (code points, word spans, 64-bit word hashes), so the
operators work on millions of words without a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

#: Code points handled at once; a longer text is handled alone.
CHUNK_CHARS = 400_000

_RADIX = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_tables: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """White-space separated words of several texts, in text order."""

    codes: np.ndarray      # code points of all texts, each followed by a line feed
    lower: np.ndarray      # the same in lower case
    text_start: np.ndarray  # where each text starts in codes; one more for the end
    start: np.ndarray      # first code point of each word
    end: np.ndarray        # one past its last
    text: np.ndarray       # index of the text it belongs to
    hashes: np.ndarray     # 64-bit hash of the lower-case word


def chunks(texts: list, limit: int = CHUNK_CHARS) -> Iterator[slice]:
    """Slices of texts with at most ``limit`` code points, or one longer text."""
    first, total = 0, 0
    for i, text in enumerate(texts):
        size = len(text) if text else 0
        if i > first and total + size > limit:
            yield slice(first, i)
            first, total = i, 0
        total += size
    if first < len(texts):
        yield slice(first, len(texts))


def character_table(name: str) -> np.ndarray:
    """Per code point below 65,536: its ``lower`` case, or whether it ``isalnum``."""
    if name not in _tables:
        chars = map(chr, range(1 << 16))
        if name == "lower":
            lowered = ((c, c.lower()) for c in chars)
            _tables[name] = np.fromiter((ord(x) if len(x) == 1 else ord(c) for c, x in lowered), np.uint32)
        else:
            _tables[name] = np.fromiter((getattr(c, name)() for c in chars), bool)
    return _tables[name]


def look_up(name: str, codes: np.ndarray) -> np.ndarray:
    """Character table values; code points from 65,536 on stay as they are, or False."""
    table = character_table(name)
    values = table[codes & 0xFFFF]
    high = codes > 0xFFFF
    if high.any():
        values[high] = codes[high] if name == "lower" else False
    return values


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("powers", ())) < n:
        size = max(n, CHUNK_CHARS + 1024)
        for name, radix in (("powers", _RADIX), ("inverses", pow(_RADIX, -1, 1 << 64))):
            steps = np.full(size, radix, np.uint64)
            steps[0] = 1
            _tables[name] = np.cumprod(steps, dtype=np.uint64)
    return _tables["powers"], _tables["inverses"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def span_hasher(codes: np.ndarray):
    """A function giving 64-bit hashes of ranges [start, end) of codes in constant time each.

    It takes arrays of starts and ends, or two slices.
    """
    powers, inverses = _powers(len(codes) + 1)
    prefix = np.zeros(len(codes) + 1, np.uint64)
    if codes.dtype == np.uint8:
        values = mixed(np.arange(1, 257, dtype=np.uint64))[codes]
    else:
        values = mixed(codes.astype(np.uint64) + np.uint64(1))
    np.cumsum(values * powers[:len(codes)], out=prefix[1:])
    return lambda start, end: mixed((prefix[end] - prefix[start]) * inverses[start])


def words_of(texts: list) -> Words:
    """Word spans and hashes of the texts; a null text counts as empty."""
    texts = [t or "" for t in texts]
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)
    text_start = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=text_start[1:])
    lower = look_up("lower", codes)
    inside = (codes != 32) & ((codes < 9) | (codes > 13))
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(codes) and inside[0]:
        change = np.concatenate([[0], change])
    start, end = change[::2], change[1::2]
    text = np.searchsorted(text_start, start, "right") - 1
    return Words(codes, lower, text_start, start, end, text, span_hasher(lower)(start, end))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values in each range between neighbouring bounds; 0 for an empty range."""
    total = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str],
                 rows: int = 20_000) -> Iterator[pd.DataFrame]:
    """Frames of complete groups from batches that are sorted by ``keys``.

    A group that spans batches is put together; small groups share a frame of
    about ``rows`` rows, so callers handle many groups in one numpy step.
    """
    held: list[pd.DataFrame] = []
    size, due = 0, rows
    for batch in batches:
        frame = batch.to_pandas()
        if not len(frame):
            continue
        held.append(frame)
        size += len(frame)
        if size < due:
            continue
        frame = pd.concat(held, ignore_index=True)
        last = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(frame) - int(np.argmin(last[::-1])) if not last.all() else 0
        if cut:
            yield frame.iloc[:cut].reset_index(drop=True)
        held = [frame.iloc[cut:]]
        size = len(held[0])
        due = max(rows, 2 * size)
    if size:
        yield pd.concat(held, ignore_index=True)


def group_bounds(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Row numbers at which the groups of a sorted frame start, and its length."""
    values = frame[keys].to_numpy()
    change = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
    return np.concatenate([[0], change, [len(frame)]]).astype(np.int64)

"""Removing long passages that occur more than once, byte by byte.

A passage is a run of WINDOW bytes. Each window has an anchor, its least
k-gram by hash, so equal windows have equal anchors at the same place in them.
Neighbouring windows with one anchor form a stretch. An anchor that occurs once
rules out all its windows; one whose stretches are all equal settles them. For
the rest, the bytes of the different stretches of an anchor are brought
together and their windows put in suffix order. A longest-previous-factor
array, from the previous and the next smaller position in that order, then
tells which windows repeat an earlier one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropscope.llm.tables import stored
from dropscope.llm.textbatch import chunks, mixed, span_hasher, whole_groups

WINDOW = 200
GRAM = 32
#: K-grams that start in one window.
REACH = WINDOW - GRAM + 1
#: Texts handled at once, and windows sorted at once.
TEXTS = 250
SORTED_WINDOWS = 50_000
_PLACE_BITS = np.uint64(28)


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """text, anchor hash, content hash, first window and number of windows of every stretch."""
    joined = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    none = tuple(np.zeros(0, np.int64) for _ in range(5))
    if not (sizes >= WINDOW).any():
        return none
    hashed = span_hasher(joined)
    at = np.arange(len(joined) - GRAM + 1)
    grams = hashed(slice(0, len(at)), slice(GRAM, len(joined) + 1))
    # The least k-gram of each window, the first of equal ones, by windows of doubled size.
    least = (grams >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64)
    size = 1
    while 2 * size <= REACH:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = REACH - size
    least = np.minimum(least[:len(least) - rest], least[rest:])
    anchor = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)[:len(anchor)]
    inside = np.arange(len(anchor)) + WINDOW <= (starts + sizes)[text]
    first = np.flatnonzero(inside & np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    # A stretch ends where the next one begins or the text has no more windows.
    end = np.minimum(np.append(first[1:], len(anchor)), (starts + sizes)[text[first]] - WINDOW + 1)
    content = mixed(hashed(first, end + WINDOW - 1) + (anchor[first] - first).astype(np.uint64))
    return (text[first], grams[anchor[first]].view(np.int64), content.view(np.int64), first - starts[text[first]],
            end - first)


def longest_previous_factors(data: np.ndarray, starts: np.ndarray, limit: int = WINDOW) -> np.ndarray:
    """For each start, in ascending order, how far it repeats one before it, up to ``limit`` bytes."""
    windows = np.lib.stride_tricks.sliding_window_view(data, limit)[starts]
    order = np.argsort(np.ascontiguousarray(windows).view(f"S{limit}").ravel(), kind="stable")
    sorted_windows = windows[order]
    differ = sorted_windows[1:] != sorted_windows[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), limit)
    factors = np.zeros(len(starts), np.int64)
    # On the stack lie the places still without a next smaller one, each with what it shares with the one below.
    stack: list[list[int]] = []
    for place, shared in zip(order.tolist(), [0, *common.tolist()], strict=True):
        while stack and stack[-1][0] > place:
            top, below = stack.pop()
            factors[top] = max(below, shared)  # previous smaller, next smaller
            shared = min(shared, below)
        stack.append([place, shared])
    for place, below in stack:
        factors[place] = below
    return factors


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("document"))


def _found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
        ids = batch.column("document").to_numpy()
        for part in chunks(texts):
            text, anchor, content, first, count = stretches(texts[part])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[part][text]), pa.array(anchor), pa.array(content), pa.array(first.astype(np.int32)),
                 pa.array(count.astype(np.int32))], ["document", "anchor", "content", "first", "count"])


def _flat(column: pa.ListArray, names: tuple[str, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Bounds of each row's structs, and their fields as flat arrays."""
    sizes = np.array([0 if n is None else n for n in pc.list_value_length(column).to_pylist()], np.int64)
    held = column.flatten()
    return np.concatenate([[0], np.cumsum(sizes)]), [held.field(name).to_numpy() for name in names]


def _bytes_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted stretches of each text."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            part = batch.slice(at, TEXTS)
            bounds, (anchor, content, count, first) = _flat(part.column("wanted"), ("anchor", "content", "count", "first"))
            data = []
            for i, text in enumerate(part.column("text").to_pylist()):
                text, own = (text or "").encode(), slice(bounds[i], bounds[i + 1])
                data += [text[a:b] for a, b in zip(first[own], first[own] + count[own] + WINDOW - 1, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(content), pa.array(count),
                                              pa.array(data, pa.binary())], ["anchor", "content", "count", "data"])


def _matched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows (low, high) in each different stretch of an anchor."""
    for frame in whole_groups(batches, ["anchor"], rows=1000):
        frame = frame.drop_duplicates(["anchor", "content"], ignore_index=True)
        data = np.frombuffer(b"".join(frame["data"]), np.uint8)
        count = frame["count"].to_numpy(dtype=np.int64)
        row = np.repeat(np.arange(len(frame)), count)
        window = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        starts = window + np.repeat(np.arange(len(frame)) * (WINDOW - 1) + np.cumsum(count) - count, count)
        # Equal windows have equal hashes, so the windows can be put in suffix order part by part.
        hashes = span_hasher(data)(starts, starts + WINDOW)
        repeats = np.zeros(len(starts), bool)
        parts = np.uint64(len(starts) // SORTED_WINDOWS + 1)
        for k in range(int(parts)):
            own = np.flatnonzero(hashes % parts == k)
            later = longest_previous_factors(data, starts[own]) >= WINDOW
            # The earlier copy of a repeated window is repeated as well.
            repeats[own] = np.isin(hashes[own], hashes[own[later]])
        edge = np.diff(np.concatenate([[False], repeats, [False]]).astype(np.int8))
        cut = np.flatnonzero((row[1:] != row[:-1]) & repeats[1:] & repeats[:-1]) + 1
        low = np.sort(np.concatenate([np.flatnonzero(edge == 1), cut]))
        high = np.sort(np.concatenate([np.flatnonzero(edge == -1), cut])) - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(frame["anchor"].to_numpy()[row[low]]), pa.array(frame["content"].to_numpy()[row[low]]),
             pa.array(window[low].astype(np.int32)), pa.array(window[high].astype(np.int32))],
            ["anchor", "content", "low", "high"])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes of its repeated windows."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            part = batch.slice(at, TEXTS)
            bounds, (lows, highs) = _flat(part.column("marks"), ("low", "high"))
            rows = []
            for i, text in enumerate(part.column("text").to_pylist()):
                data, own = (text or "").encode(), slice(bounds[i], bounds[i + 1])
                order = np.argsort(lows[own])
                low, high = lows[own][order], np.maximum.accumulate(highs[own][order] + WINDOW)
                new = np.flatnonzero(low[1:] > high[:-1]) + 1
                runs = len(new) + (len(low) > 0)
                starts, ends = (low[[0, *new]], high[[*(new - 1), -1]]) if runs else (low, high)
                kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)], strict=True))
                rows.append((len(data), len(data) - len(kept), runs, kept))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]),
                 pa.array(columns[3], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the kept bytes of each document.

    A byte goes if a run of WINDOW bytes that covers it also starts anywhere
    else, in the same text or another; runs never cross texts. The first copy
    goes like the others. A null text counts as empty. Repeated rows are copies
    of each other.
    """
    texts = _keyed(documents)
    found = texts.select("document", "text").mapInArrow(
        _found, "document long, anchor long, content long, first int, count int")
    anchors = (found.groupBy("anchor").agg(F.count("*").alias("times"), F.min("content").alias("one"),
                                           F.max("content").alias("other")).where("times > 1")
               .select("anchor", (F.col("one") != F.col("other")).alias("differ")))
    # Stored first, so that the join below may split an anchor with very many rows.
    shared = stored(found.join(stored(anchors, "passages-anchors"), "anchor"), "passages-shared")
    settled = shared.where("not differ").select(
        "document", F.col("first").alias("low"), (F.col("first") + F.col("count") - 1).alias("high"))

    open_rows = shared.where("differ")
    kinds = open_rows.groupBy("anchor", "content").agg(
        F.count("*").alias("times"), F.min("document").alias("document"), F.first("count").alias("count"))
    kinds = stored(kinds, "passages-kinds")
    source = (open_rows.select("anchor", "content", "document", "first")
              .join(kinds, ["anchor", "content", "document"]).groupBy("anchor", "content", "document", "count")
              .agg(F.min("first").alias("first")))
    wanted = source.groupBy("document").agg(F.collect_list(F.struct("anchor", "content", "count", "first")).alias("wanted"))
    matched = (texts.join(wanted, "document").select("text", "wanted")
               .mapInArrow(_bytes_of, "anchor long, content long, count int, data binary")
               .repartition("anchor").sortWithinPartitions("anchor", "content")
               .mapInArrow(_matched, "anchor long, content long, low int, high int"))
    copied = kinds.where("times > 1").select("anchor", "content", F.lit(0).alias("low"), (F.col("count") - 1).alias("high"))
    parts = (open_rows.join(matched.unionAll(copied), ["anchor", "content"])
             .select("document", (F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high")))
    marks = (stored(settled.unionAll(parts), "passages-marks").groupBy("document")
             .agg(F.collect_set(F.struct("low", "high")).alias("marks")))
    return (texts.join(marks, "document", "left").select("doc_id", "text", "marks")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))

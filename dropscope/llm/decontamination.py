"""Finding test items that leaked into training texts.

The items form a BM25 index whose scores are scaled so that an item scores 1
against itself. Every passage of every text is a query. The index stores, for
each term and block of items, the largest share that the term has in any item
of the block. A block whose largest shares together can't reach the threshold
is skipped; only the others have their postings read. What scores above the
threshold must then share word sequences with the item's question and answer.
Items too short for scores are searched as whole word sequences. In scripts
without spaces each character counts as a word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropscope.llm.tables import stored
from dropscope.llm.textbatch import Words, chunks, mixed, words_of

K1, B = 1.2, 0.75
#: Least share of an item's own score that a passage must reach.
THRESHOLD = 0.5
#: Least share of the word triples of question and answer found in the passage.
OVERLAP = 0.5
#: Items with fewer words must occur as they are.
LEAST_WORDS = 8
#: Items with fewer words can't be told from chance and are left out.
LEAST_SEQUENCE = 3
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                      "\uf900-\ufaff\U00020000-\U0003ffff])")
#: Part of an item that counts as its answer: the last quarter, at least this many words.
ANSWER_WORDS = 5
#: Words of items in one index, about; a larger test set is searched index by index, with the same scores.
INDEX_WORDS = 250_000
BLOCK_ITEMS = 32
#: Least words from one passage to the next; longer items get the next power of two.
PASSAGE_WORDS = 64
#: Bounds of passages by blocks held at once.
BOUNDS = 2_000_000

RESULT = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"


class Statistics(NamedTuple):
    """What BM25 needs to know about all items of a test set."""

    items: int
    mean: float               # words in an item
    holding: dict[int, int]   # items that hold a term


class Postings(NamedTuple):
    """Items of similar length; postings are in runs of one term and one block of items."""

    ids: list[int]
    words: list[np.ndarray]
    weights: list[dict[int, float]]  # by item: share of its own score for each term
    terms: np.ndarray      # sorted hashes of the deciding terms
    first: np.ndarray      # first run of each term
    run_start: np.ndarray  # first posting of each run
    run_block: np.ndarray
    run_most: np.ndarray   # largest share in the run
    items: np.ndarray
    shares: np.ndarray
    needed: np.ndarray     # by item: what the deciding terms must reach
    stride: int            # words from one passage to the next; passages are twice as long


class ItemIndex(NamedTuple):
    groups: list[Postings]
    short: dict[int, dict[int, list[int]]]  # by number of words: ids of short items by hash of the sequence


def _words(texts: list) -> Words:
    return words_of([t if not t or t.isascii() else UNSPACED.sub(r" \1 ", t) for t in texts])


def _sequences(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all sequences of n words."""
    total = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        total = mixed(total + words[k:k + len(total)])
    return total


def _statistics(words: list[np.ndarray]) -> Statistics:
    terms, holding = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, words)]), return_counts=True)
    return Statistics(len(words), sum(map(len, words)) / max(1, len(words)),
                      dict(zip(terms.tolist(), holding.tolist(), strict=True)))


def build_index(items: list[tuple[int, str]], known: Statistics | None = None) -> ItemIndex:
    """Index items (id, text); ``known`` describes the whole test set if these are only part of it."""
    found = _words([text for _, text in items])
    words = np.split(found.hashes, np.searchsorted(found.text, np.arange(1, len(items))))
    short: dict[int, dict[int, list[int]]] = {}
    by_stride: dict[int, list[tuple[int, np.ndarray]]] = {}
    for (item, _), w in zip(items, words, strict=False):
        if len(w) >= LEAST_WORDS:
            stride = max(PASSAGE_WORDS, 1 << (len(w) - 1).bit_length())
            by_stride.setdefault(stride, []).append((item, w))
        elif len(w) >= LEAST_SEQUENCE:
            short.setdefault(len(w), {}).setdefault(int(_sequences(w, len(w))[0]), []).append(item)
    known = known or _statistics([w for w in words if len(w) >= LEAST_WORDS])
    return ItemIndex([_postings(*zip(*group, strict=True), known, stride)
                      for stride, group in sorted(by_stride.items())], short)


def _postings(ids: tuple[int, ...], words: tuple[np.ndarray, ...], known: Statistics, stride: int) -> Postings:
    weights, postings, needed = [], [], np.zeros(len(words))
    for i, w in enumerate(words):
        norm = K1 * (1 - B + B * len(w) / known.mean)
        raw = {}
        for term, n in zip(*(x.tolist() for x in np.unique(w, return_counts=True)), strict=True):
            holding = known.holding[term]
            rarity = math.log(1 + (known.items - holding + 0.5) / (holding + 0.5))
            raw[term] = rarity * n * (K1 + 1) / (n + norm)
        total = sum(raw.values())
        shares = {t: x / total for t, x in raw.items()}
        weights.append(shares)
        # The commonest terms, which together stay below half the threshold, don't decide.
        rest = 0.0
        for term in sorted(shares, key=lambda t: (-known.holding[t], t)):
            if rest + shares[term] < THRESHOLD / 2:
                rest += shares[term]
            else:
                postings.append((term, i, shares[term]))
        needed[i] = THRESHOLD - rest - 1e-9
    postings.sort()
    of_term, items = np.array([p[0] for p in postings], np.uint64), np.array([p[1] for p in postings], np.int64)
    shares = np.array([p[2] for p in postings])
    block = items // BLOCK_ITEMS
    starts = np.flatnonzero(np.append(True, (of_term[1:] != of_term[:-1]) | (block[1:] != block[:-1])))
    terms, first = np.unique(of_term[starts], return_index=True)
    return Postings(list(ids), list(words), weights, terms, np.append(first, len(starts)),
                    np.append(starts, len(items)), block[starts], np.maximum.reduceat(shares, starts),
                    items, shares, needed, stride)


def _ranges(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [first, end), and for each the number of its range."""
    count = end - first
    of = np.repeat(np.arange(len(first)), count)
    return np.arange(len(of)) + (first - np.cumsum(count) + count)[of], of


def _candidates(term: np.ndarray, segment: np.ndarray, segments: int, index: Postings) -> np.ndarray:
    """(passage, item) pairs whose bound passes; passage p covers segments p and p + 1.

    ``segment`` is in order.
    """
    blocks, items = -(-len(index.ids) // BLOCK_ITEMS), len(index.ids)
    least = np.minimum.reduceat(index.needed, np.arange(0, items, BLOCK_ITEMS))
    pairs = [np.zeros((0, 2), np.int64)]
    step = max(1, BOUNDS // blocks)
    for low in range(0, segments, step):
        size = min(step, segments - low)
        own = slice(*np.searchsorted(segment, [low, low + size + 1]))
        run, hit = _ranges(index.first[term[own]], index.first[term[own] + 1])
        at, block = segment[own][hit] - low, index.run_block[run]
        bound = np.bincount(at * blocks + block, weights=index.run_most[run],
                            minlength=(size + 1) * blocks).reshape(size + 1, blocks)
        passes = np.zeros((size + 2, blocks), bool)
        passes[1:-1] = bound[:-1] + bound[1:] >= least
        # A segment's postings are read if either passage that covers it may pass.
        read = np.flatnonzero(passes[at, block] | passes[at + 1, block])
        posting, of = _ranges(index.run_start[run[read]], index.run_start[run[read] + 1])
        passage = np.concatenate([at[read][of], at[read][of] - 1])
        inside = (passage >= 0) & (passage < size)
        key, where = np.unique((passage * items + np.tile(index.items[posting], 2))[inside], return_inverse=True)
        total = np.bincount(where, weights=np.tile(index.shares[posting], 2)[inside], minlength=len(key))
        key = key[total >= index.needed[key % items]]
        pairs.append(np.stack([key // items + low, key % items], axis=1))
    return np.concatenate(pairs)


def _triples(words: np.ndarray) -> np.ndarray:
    return _sequences(words, min(3, len(words)))


def search(texts: list, index: ItemIndex) -> list[list[tuple[int, float, float, float]]]:
    """For each text the items that leaked into it: (id, score, question and answer overlap)."""
    w = _words(texts)
    out: list[dict[tuple[int, int], tuple]] = [{} for _ in texts]
    whole: list[set[tuple]] = [set() for _ in texts]
    for n, items in index.short.items():
        sequences = _sequences(w.hashes, n)
        same = w.text[:len(sequences)] == w.text[n - 1:n - 1 + len(sequences)]
        for at in np.flatnonzero(same & np.isin(sequences, np.array(list(items), np.uint64))):
            whole[w.text[at]].update((item, 1.0, 1.0, 1.0) for item in items[int(sequences[at])])
    for group in index.groups if len(w.hashes) else []:
        _search_group(w, group, out)
    return [sorted(found.values(), key=str) + sorted(more, key=str) for found, more in zip(out, whole, strict=True)]


def _search_group(w: Words, index: Postings, out: list[dict[tuple[int, int], tuple]]) -> None:
    """Add to each text's findings the items of one group, by the group's stride and the item's place."""
    # Segments of ``stride`` words that never cross texts, and an empty one after each text.
    first = np.searchsorted(w.text, np.arange(len(out) + 1))
    used = -(-np.diff(first) // index.stride) + 1
    segment_start = np.concatenate([[0], np.cumsum(used)])
    segment = segment_start[w.text] + (np.arange(len(w.text)) - first[w.text]) // index.stride
    seen = np.zeros(1 << 20, bool)
    seen[(index.terms >> np.uint64(44)).astype(np.int64)] = True
    hit = np.flatnonzero(seen[(w.hashes >> np.uint64(44)).astype(np.int64)])
    term = np.minimum(np.searchsorted(index.terms, w.hashes[hit]), len(index.terms) - 1)
    same = index.terms[term] == w.hashes[hit]
    pairs = _candidates(term[same], segment[hit[same]], int(segment_start[-1]), index)
    last, words, terms, triples = -1, None, set(), None
    for passage, item in pairs.tolist():
        if passage != last:
            text = int(np.searchsorted(segment_start, passage, "right")) - 1
            at = first[text] + (passage - segment_start[text]) * index.stride
            words = w.hashes[at:min(at + 2 * index.stride, first[text + 1])]
            last, terms, triples = passage, set(words.tolist()), None
        score = sum(x for t, x in index.weights[item].items() if t in terms)
        if score < THRESHOLD or not len(words):
            continue
        if triples is None:
            triples = _triples(words)
        own = index.words[item]
        cut = len(own) - max(ANSWER_WORDS, len(own) // 4)
        question, answer = (float(np.isin(_triples(part), triples).mean()) for part in (own[:cut], own[cut:]))
        if min(question, answer) >= OVERLAP:
            found = (index.ids[item], score, question, answer)
            key = (index.stride, item)
            out[text][key] = max(out[text].get(key, found), found)


def leaked_items(text: Column, index: ItemIndex) -> Column:
    """The items of an index that leaked into a text; none for a null or empty text."""
    @F.pandas_udf(RESULT)
    def searched(texts: pd.Series) -> pd.Series:
        texts = texts.tolist()
        names = ("item_id", "score", "question_overlap", "answer_overlap")
        return pd.Series([[dict(zip(names, row, strict=True)) for row in rows]
                          for part in chunks(texts) for rows in search(texts[part], index)], dtype=object)

    return searched.asNondeterministic()(text)


def _with_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for part in chunks(frame["text"].tolist()):
            rows = frame.iloc[part]
            w = _words(rows["text"].tolist())
            words = np.split(w.hashes.view(np.int64), np.searchsorted(w.text, np.arange(1, len(rows))))
            yield rows.assign(size=[len(x) for x in words], terms=[np.unique(x) for x in words])


def indexes(benchmark: DataFrame, most: int = INDEX_WORDS) -> Iterator[ItemIndex]:
    """Indexes of all items, each of about ``most`` words, so that each may be sent to all tasks.

    Term frequencies and lengths are those of the whole test set, so scores
    don't depend on how it is divided. Null texts, and repeated rows, are left out.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.col("text").isNotNull()).distinct()
    items = stored(items.mapInPandas(_with_terms, "item_id long, text string, size long, terms array<long>"),
                   "test-items")
    scored = F.when(F.col("size") >= LEAST_WORDS, F.col("size"))
    count, mean, size = items.agg(F.count(scored), F.avg(scored), F.sum("size")).first()
    parts = -(-(size or 0) // most)
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, parts))))
    terms = items.where(scored.isNotNull()).select("part", F.explode("terms").alias("term"))
    holding = terms.groupBy("term").agg(F.count("*").alias("holding"))
    if parts > 1:
        holding = stored(holding, "test-terms")
    for part in range(parts):
        chosen = items.where(F.col("part") == part).select("item_id", "text").collect()
        own = holding if parts == 1 else holding.join(terms.where(F.col("part") == part), "term", "left_semi")
        known = Statistics(count, mean or 0.0, {r["term"] % (1 << 64): r["holding"] for r in own.collect()})
        yield build_index(sorted(((r["item_id"], r["text"]) for r in chosen), key=lambda x: (x[0] is None, x)), known)


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and leaked item, with its BM25 score and overlaps.

    Items of fewer than LEAST_WORDS words are found word for word only, with
    score and overlaps 1; those of fewer than LEAST_SEQUENCE are not searched.
    A document row that is repeated has its rows repeated.
    """
    out = None
    for index in indexes(benchmark):
        found = documents.select("doc_id", F.explode(leaked_items(F.col("text"), index)).alias("leak"))
        found = found.select("doc_id", "leak.*")
        out = found if out is None else out.unionAll(found)
    if out is None:
        out = documents.sparkSession.createDataFrame(
            [], "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
    return out


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents into which no item leaked, with all their columns."""
    for index in indexes(benchmark):
        documents = documents.where(F.size(leaked_items(F.col("text"), index)) == 0)
    return documents

"""Near-duplicate texts: a Jaccard join over word shingles by chosen paths.

Texts with the same shingles are one set. A set's tokens are the values of its
min-hashes. Each run sends a set down random paths: at every node it follows
the tokens that a hash of path and token picks, a bit more than one of those
that two similar sets share. Sets that meet in a small bucket are compared
there; large buckets are split further. Runs repeat until a pair at the
threshold has met with the target probability. What meets forms groups, within
which all pairs are then compared exactly, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropscope.llm.components import connected_components, local_roots
from dropscope.llm.tables import stored
from dropscope.llm.textbatch import chunks, group_bounds, mixed, whole_groups, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
#: Min-hashes per set, and how many of those that two sets at the threshold share a node follows.
TOKENS = 64
#: Close to 1, so that a large group of near copies doesn't multiply on its way down.
SHARED_CHOICES = 1.25
#: Buckets up to this size are compared pair by pair, which takes less time than splitting them; larger ones are
#: split, down to DEPTH.
BUCKET = 1000
DEPTH = 4
#: Share of equal min-hashes from which a pair is compared exactly: four standard errors below the threshold.
SKETCH_SHARE = SIMILARITY - 4 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / TOKENS)
#: Sets compared with each other in one step.
BLOCK = 400

_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HASH_BITS = np.uint64(44)


def shingle_sets(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Different shingle hashes of all texts, text by text, and where each text's start.

    A text with fewer words than a shingle has one shingle of all its words; one without words has none.
    """
    w = words_of(texts)
    n = len(texts)
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    counts = np.bincount(w.text, minlength=n)
    for size in range(1, SHINGLE_WORDS + 1):
        if size < SHINGLE_WORDS and not (counts == size).any():
            continue
        count = len(w.hashes) - size + 1
        if count < 1:
            continue
        fits = w.text[:count] == w.text[size - 1:]
        fits &= (counts[w.text[:count]] == size) if size < SHINGLE_WORDS else True
        at = np.flatnonzero(fits)
        total = np.full(len(at), size, np.uint64)
        for k in range(size):
            total = mixed(total + w.hashes[at + k])
        parts.append((w.text[at], total))
    text = np.concatenate([p[0] for p in parts]).astype(np.uint64)
    keys = np.unique((text << _HASH_BITS) | (np.concatenate([p[1] for p in parts]) >> (np.uint64(64) - _HASH_BITS)))
    bounds = np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) << _HASH_BITS)
    return keys & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), bounds


def _per_text(function, values: np.ndarray, bounds: np.ndarray, empty: int) -> np.ndarray:
    out = np.full(len(bounds) - 1, empty, np.uint64)
    some = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(some):
        out[some] = function.reduceat(values, bounds[some])
    return out


def set_hashes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each set, whatever the order of its texts' words."""
    return mixed(_per_text(np.add, mixed(shingles + np.uint64(1)), bounds, 0)).view(np.int64)


def sketches(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """TOKENS min-hashes of 32 bits for each set."""
    spread = mixed(shingles + np.uint64(77))
    return np.stack([(_per_text(np.minimum, spread * factor, bounds, 0) >> np.uint64(32)).astype(np.uint32)
                     for factor in _FACTORS], axis=1)


def runs_for(recall: float, depth: int) -> int:
    """Runs after which a pair at the threshold has met at ``depth`` with probability ``recall``."""
    meets = 1.0
    for _ in range(depth):
        meets = 1 - math.exp(-SHARED_CHOICES * meets)
    return math.ceil(math.log(1 - recall) / math.log(1 - meets))


def _next_paths(path: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and paths of the children that each row's path and tokens pick."""
    token = mixed(sketch.astype(np.uint64) + (np.arange(TOKENS, dtype=np.uint64) << np.uint64(32)))
    child = mixed(token ^ path[:, None])
    limit = np.uint64(int(SHARED_CHOICES / (SIMILARITY * TOKENS) * 2.0 ** 64))
    row, column = np.nonzero(mixed(child + np.uint64(9)) < limit)
    return row, child[row, column]


def _sketch_matrix(column: pd.Series | pa.Array) -> np.ndarray:
    values = column.to_pylist() if isinstance(column, pa.Array) else column
    return np.frombuffer(b"".join(values), np.uint32).reshape(-1, TOKENS)


def _walk(frame: DataFrame, runs: int = 0) -> DataFrame:
    """Next paths (path, set) of rows (set, sketch), from their ``path`` or from the roots of all runs."""
    def walked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 5000):
                part = batch.slice(at, 5000)
                ids, sketch = part.column("set").to_numpy(), _sketch_matrix(part.column("sketch"))
                starts = ([mixed(np.full(len(ids), run + 1, np.uint64)) for run in range(runs)]
                          or [part.column("path").to_numpy().view(np.uint64)])
                for start in starts:
                    row, path = _next_paths(start, sketch)
                    yield pa.RecordBatch.from_arrays([pa.array(path.view(np.int64)), pa.array(ids[row])], ["path", "set"])

    return frame.mapInArrow(walked, "path long, set long")


def _met(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between similar sketches of each bucket, as few as keep them connected."""
    for frame in whole_groups(batches, ["path"]):
        bounds = group_bounds(frame, ["path"])
        sketch, size, ids = _sketch_matrix(frame["sketch"]), frame["size"].to_numpy(), frame["set"].to_numpy()
        later = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(frame)) - 1
        found = []
        for at in range(0, len(frame), 100):
            count = later[at:at + 100]
            a = np.repeat(np.arange(at, at + len(count)), count)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
            close = np.minimum(size[a], size[b]) >= SIMILARITY * np.maximum(size[a], size[b])
            a, b = a[close], b[close]
            same = (sketch[a] == sketch[b]).mean(axis=1) >= SKETCH_SHARE if len(a) else np.zeros(0, bool)
            found.append((a[same], b[same]))
        a, b = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        root = local_roots(len(frame), a, b)
        linked = np.flatnonzero(root != np.arange(len(frame)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])


def candidate_links(sets: DataFrame, recall: float = RECALL) -> DataFrame:
    """Links (a, b) that connect all sets which met and look similar; sets: (set, size, sketch)."""
    links = None
    paths = _walk(sets.select("set", "sketch"), runs_for(recall, DEPTH))
    for depth in range(1, DEPTH + 1):
        paths = stored(paths, "join-paths")
        met = paths.groupBy("path").agg(F.count("*").alias("met"), F.min("set").alias("first")).where("met > 1")
        met = stored(met, "join-met")  # so that the join may split a path with very many rows
        rows = stored(paths.join(met, "path"), "join-buckets")
        small = (rows.where(F.col("met") <= BUCKET).join(sets, "set").select("path", "set", "size", "sketch")
                 .repartition("path").sortWithinPartitions("path").mapInArrow(_met, "a long, b long"))
        links = small if links is None else links.unionAll(small)
        large = rows.where(F.col("met") > BUCKET)
        if large.isEmpty():
            return links
        if depth < DEPTH:
            paths = _walk(large.join(sets, "set").select("path", "set", "sketch"))
    # Sets that are still together share nearly everything; the exact comparison decides on them.
    return links.unionAll(large.select(F.col("set").alias("a"), F.col("first").alias("b")))


def exact_links(shingles: list[np.ndarray], similarity: float = SIMILARITY) -> np.ndarray:
    """Which pairs of sets reach the similarity, as a square matrix without the diagonal."""
    n, sizes = len(shingles), np.array([len(s) for s in shingles])
    values, place, count = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    shared = count > 1
    column = (np.cumsum(shared) - 1)[place]
    keep = shared[place]
    row, column = np.repeat(np.arange(n), sizes)[keep], column[keep]
    common = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 8192
    for low in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        held = np.zeros((n, min(width, int(shared.sum()) - low)), np.float32)
        held[row[part], column[part] - low] = 1
        common += held @ held.T
    links = common >= similarity * (sizes[:, None] + sizes[None] - common) - 1e-6
    np.fill_diagonal(links, False)
    return links & (common > 0)


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per set and pair of blocks: number of documents linked to it, and a set it is connected to."""
    keys = ["root", "low", "high"]
    for frame in whole_groups(batches, keys, rows=2000):
        frame = frame.drop_duplicates([*keys, "set"], ignore_index=True)  # repeated rows of one document
        bounds = group_bounds(frame, keys)
        ids, copies, own = (frame[c].to_numpy() for c in ("set", "copies", "own"))
        low, high = frame["low"].to_numpy(), frame["high"].to_numpy()
        shingles = [np.frombuffer(s, np.uint64) for s in frame["shingles"]]
        linked, root = np.zeros(len(frame), np.int64), np.arange(len(frame))
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            links = exact_links(shingles[start:end])
            if low[start] != high[start]:
                links &= own[start:end, None] != own[None, start:end]
            linked[start:end] = links @ copies[start:end]
            root[start:end] = start + local_roots(end - start, *np.nonzero(links))
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked), pa.array(ids[root])], ["set", "links", "to"])


def _classes(documents: DataFrame, recall: float) -> DataFrame:
    """Per row of documents: doc_id, text_hash, root (null without words), class_id, n_links."""
    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in chunks(texts):
                shingles, bounds = shingle_sets(texts[part])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part], batch.column("text_hash")[part], pa.array(set_hashes(shingles, bounds)), pa.array(np.diff(bounds)),
                     pa.array([s.tobytes() for s in sketches(shingles, bounds)], pa.binary())],
                    ["doc_id", "text_hash", "set", "size", "sketch"])

    rows = stored(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        described, "doc_id long, text_hash long, set long, size long, sketch binary"), "join-sketches")
    sets = stored(rows.where("size > 0").groupBy("set").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("size").alias("size"),
        F.first("sketch").alias("sketch")), "join-sets")
    groups = stored(connected_components(candidate_links(sets.select("set", "size", "sketch"), recall)), "join-groups")

    # Sizes and names of groups are tables of their own, so that the joins may split a very large group.
    sizes = stored(groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "join-sizes")
    wanted = (groups.join(sizes, "root").join(sets.select(F.col("set").alias("node"), "first_id", "copies"), "node")
              .select(F.col("node").alias("set"), "root", "blocks", "copies", "first_id"))

    def shingled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in chunks(texts):
                shingles, bounds = shingle_sets(texts[part])
                # Another document may have the same id; only the text that stands for the set counts.
                right = np.flatnonzero(set_hashes(shingles, bounds) == batch.column("set")[part].to_numpy())
                held = batch.select(["set", "root", "blocks", "copies"]).slice(part.start, part.stop - part.start)
                sets_of = pa.array([shingles[bounds[i]:bounds[i + 1]].tobytes() for i in right], pa.binary())
                yield pa.RecordBatch.from_arrays([*held.take(pa.array(right)).columns, sets_of],
                                                 ["set", "root", "blocks", "copies", "shingles"])

    texts = documents.select("doc_id", "text")
    members = (texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["first_id"]))
               .select("text", "set", "root", "blocks", "copies")
               .mapInArrow(shingled, "set long, root long, blocks long, copies long, shingles binary"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks"))
    pairs = (members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "own", "set", "copies", "shingles"))
    compared = stored(pairs.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high")
                      .mapInArrow(_compared, "set long, links long, to long"), "join-links")
    classes = connected_components(compared.select(F.col("set").alias("a"), F.col("to").alias("b")))
    linked = (sets.select("set", "first_id", "copies")
              .join(compared.groupBy("set").agg(F.sum("links").alias("links")), "set", "left")
              .join(classes.withColumnRenamed("node", "set"), "set", "left")
              .withColumn("root", F.coalesce("root", "set")))
    linked = stored(linked, "join-linked")
    names = stored(linked.groupBy("root").agg(F.min("first_id").alias("class_id")), "join-names")
    found = linked.join(names, "root").select(
        "set", "root", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    texts = rows.select("doc_id", "text_hash", F.when(F.col("size") > 0, F.col("set")).alias("set"))
    return texts.join(found, "set", "left").select(
        "doc_id", "text_hash", "root", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicates(documents: DataFrame, recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, class_id and n_links.

    Documents are linked if the Jaccard similarity of their shingles is at
    least SIMILARITY. class_id is the least doc_id of all that links connect,
    n_links the number of documents that the document is linked to, copies
    included. A null or empty text is linked to nothing and is its own class.
    """
    return _classes(documents, recall).select("doc_id", "class_id", "n_links")


def one_of_each(documents: DataFrame, recall: float = RECALL) -> DataFrame:
    """The documents with one of each class, that with the least doc_id; all columns stay.

    Null and empty texts are no duplicates and stay.
    """
    rows = _classes(documents, recall)
    copies = rows.groupBy("doc_id", "text_hash").agg(F.min("root").alias("root"), F.count("*").alias("rows"))
    copies = stored(copies, "join-copies")
    first = Window.partitionBy("root").orderBy("doc_id", "text_hash")
    kept = (copies.where("root is not null").withColumn("place", F.row_number().over(first)).where("place <= 1")
            .drop("place").unionAll(copies.where("root is null").withColumn("rows", F.lit(1))))
    kept = stored(kept.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("rows").alias("_rows")),
                  "join-kept")
    same = documents["doc_id"].eqNullSafe(kept["_id"]) & (F.xxhash64(documents["text"]) == kept["_hash"])
    single = documents.join(kept.where("_rows = 1"), same, "left_semi")
    repeated = kept.where("_rows > 1")
    if repeated.isEmpty():
        return single
    return single.unionAll(documents.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))

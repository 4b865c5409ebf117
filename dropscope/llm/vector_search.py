"""Nearest vectors through shifted Hilbert curves.

Vectors are projected onto a few dimensions and ordered along several Hilbert
curves, each rotated and shifted. Vectors near each other mostly lie close
together on one of the curves, so the windows around a query, merged over all
curves, give good neighbours. The worst of these then tells which further
blocks of a curve could hold a nearer vector: each block has a centre and a
radius. Only these blocks are searched as well, so nothing nearer is missed.
Where vectors have no structure, that is most blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropscope.llm.tables import stored

CURVES = 4
AXES = 6
BITS = 5
#: Vectors on either side of a query along each curve.
WINDOW = 64
BLOCK = 512
#: Queries that meet a block together.
QUERY_ROWS = 4096


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places of grid cells (row x axis, each below 2 ** bits) along a Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    axes = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(axes):
            high = (x[i] & bit) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        flip ^= np.where((x[-1] & bit) > 0, bit - 1, 0)
        bit >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(axes):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def curve_keys(units: np.ndarray, curve: int) -> np.ndarray:
    """Keys of unit vectors along one curve, which has its own projection and shift."""
    rng = np.random.default_rng([17, curve])
    size = units.shape[1]
    axes = np.linalg.qr(rng.normal(size=(max(size, AXES), AXES)))[0][:size]
    spread = (units @ axes) * np.sqrt(size) / 6 + 0.5 + rng.uniform(-0.1, 0.1, AXES)
    return hilbert_keys(np.clip(spread * (1 << BITS), 0, (1 << BITS) - 1))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
          least: np.ndarray | None = None) -> pa.RecordBatch:
    """The k nearest of the vectors for each query, where they reach ``least``."""
    rough = _unit(queries) @ _unit(vectors).T
    rough[query_ids[:, None] == ids[None]] = -np.inf
    take = min(k, len(ids))
    # A rounding error must not push out a tie.
    bound = np.partition(rough, len(ids) - take, axis=1)[:, len(ids) - take] - 1e-12
    if least is not None:
        bound = np.maximum(bound, least - 1e-12)
    row, column = np.nonzero((rough >= bound[:, None]) & np.isfinite(rough))
    a, b = queries[row], vectors[column]
    score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
    return pa.RecordBatch.from_arrays([pa.array(query_ids[row]), pa.array(ids[column]), pa.array(score)],
                                      ["query_id", "vec_id", "score"])


FOUND = "query_id long, vec_id long, score double"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, query: str, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score, the cosine, of the k nearest vectors of each query.

    ``query`` is a condition on vec_id that marks the queries among the rows
    (vec_id, embedding). Ties go to the smaller vec_id. A null or zero vector,
    one with a null or non-finite component, one without an id and one of
    another length than most take no part. Of rows with one vec_id the one with
    the least vector counts.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    usable = (vectors.select("vec_id", value.alias("vector")).where("vec_id is not null and vector is not null")
              .where(~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
              .where(F.exists("vector", lambda x: x != 0)))
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == common["size"])
    usable = usable.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("asked", F.expr(query))
    # Of equal vectors only the k + 1 with the least ids can be among the k nearest.
    alike = Window.partitionBy("vector").orderBy("vec_id")
    ranked = usable.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1)
    usable = ranked.drop("copy").unionAll(
        usable.where("asked").join(ranked.select("vec_id"), "vec_id", "left_anti")
        .select("vec_id", "vector", "asked"))

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = np.asarray(batch.column("vector").flatten()).reshape(batch.num_rows, -1)
            units = _unit(held)
            packed = pa.array([v.tobytes() for v in held], pa.binary())
            for curve in range(CURVES):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(held), curve)), pa.array(curve_keys(units, curve)), batch.column("vec_id"),
                     packed, batch.column("asked")], ["curve", "place", "vec_id", "vector", "asked"])

    curves = stored(usable.mapInArrow(keyed, "curve long, place long, vec_id long, vector binary, asked boolean")
                    .repartitionByRange("curve", "place").sortWithinPartitions("curve", "place", "vec_id"), "curves")

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            # The end of the batch before stays in reach; a query near the end of this one waits for the next.
            held = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            yield from near(held)
            held = held.slice(max(0, held.num_rows - 2 * WINDOW))

    def near(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, asked = batch.column("vec_id").to_numpy(), np.flatnonzero(np.asarray(batch.column("asked")))
        if not len(asked):
            return
        held = _matrix(batch.column("vector"))
        for at in asked:
            part = slice(max(0, at - WINDOW), at + WINDOW + 1)
            if part.stop - part.start > 1 and len(ids[part]) > 1:
                yield _best(held[at:at + 1], ids[at:at + 1], held[part], ids[part], k)

    first = stored(_ranked(curves.sortWithinPartitions("curve", "place", "vec_id").mapInArrow(windows, FOUND), k), "near")
    reached = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("least"))

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                held = _matrix(part.column("vector"))
                units = _unit(held)
                centre = units.mean(axis=0)
                radius = np.linalg.norm(units - centre, axis=1).max()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], pa.binary()) for x in (part.column("vec_id").to_numpy().tobytes(), held.tobytes(),
                                                          centre.tobytes(), radius.tobytes())],
                    ["ids", "vectors", "centre", "radius"])

    one = curves.where("curve = 0")
    asked = one.where("asked").join(reached, F.col("vec_id") == F.col("query_id"), "left")
    parts = -(-asked.count() // QUERY_ROWS)
    if not parts:
        return first.select("query_id", "rank", "vec_id", "score")
    packed = (asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"))
              .agg(F.collect_list(F.struct("vec_id", "vector", F.coalesce("least", F.lit(-2.0)).alias("least")))
                   .alias("queries")))

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                queries = np.frombuffer(b"".join(q["vector"] for q in row["queries"])).reshape(len(row["queries"]), -1)
                least = np.array([q["least"] for q in row["queries"]])
                # The cosine with any vector of the block is at most that with the centre plus the radius.
                top = _unit(queries) @ np.frombuffer(row["centre"]) + np.frombuffer(row["radius"])[0]
                open_to = np.flatnonzero(top >= least - 1e-12)
                if len(open_to):
                    asking = np.array([q["vec_id"] for q in row["queries"]])[open_to]
                    yield _best(queries[open_to], asking, vectors, ids, k, least[open_to])

    grid = (one.mapInArrow(blocks, "ids binary, vectors binary, centre binary, radius binary")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).join(packed, "part")
            .drop("part"))
    found = grid.mapInArrow(searched, FOUND).unionAll(first.select("query_id", "vec_id", "score"))
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")

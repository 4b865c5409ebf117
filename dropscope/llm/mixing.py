"""Mixing sources to target sizes by pivotal dependent rounding.

Every document of a source should be copied ``target / source size`` times,
which is rarely a whole number. The fractions are rounded in pairs: words move
between the two documents at random, in a fair way, until one of them has a
whole number of copies. So a source's total stays as it was. Groups of
documents leave at most one undecided each; these meet in the next round, in a
tree over the groups, until one is left in each source.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropscope.llm.tables import stored
from dropscope.llm.textbatch import group_bounds, whole_groups

WORD = r"[^\x20\x09-\x0D]+"
#: A document is copied at most this often, and so is a source.
MOST_COPIES = 3
#: Documents, or undecided ones of a round, that are settled together.
GROUP_ROWS = 1000


def source_targets(sizes: DataFrame) -> DataFrame:
    """source, source_no, source_size, target from rows (source, size).

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 ... and share
    the total size by weight. No target exceeds MOST_COPIES times its source;
    what is above goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    # One row per source from here on.
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
               .withColumn("source_no", F.row_number().over(order))
               .withColumn("weight", ((F.col("source_no") - 1) % 3 + 1).cast("double"))
               .withColumn("most", F.col("source_size") * MOST_COPIES))
    # The sources that fill up first come first; the level is what a weight of 1 gets once they are full.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    whole = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    leveled = sources.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(
        F.col("most") / F.col("weight"), F.col("source_no"), F.col("level").alias("level")))
    return (leveled.withColumn("final", F.min(fits).over(whole)["level"])
            .select("source", "source_no", "source_size", "documents",
                    F.least(F.coalesce(F.col("final") * F.col("weight"), F.col("most").cast("double")),
                            F.col("most").cast("double")).alias("target")))


def settle(sizes: np.ndarray, shares: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int]:
    """Round shares to 0 or 1 in pairs; the sum of size x share stays.

    Returns the shares and the index of the one left undecided, or -1.
    """
    sizes, shares, draws = sizes.astype(float).tolist(), shares.astype(float).tolist(), rng.random(len(sizes)).tolist()
    held = -1
    for i, share in enumerate(shares):
        if not 0 < share < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b = sizes[held], sizes[i]
        room_up, room_down = a * (1 - shares[held]), a * shares[held]
        up, down = min(room_up, b * share), min(room_down, b * (1 - share))
        # Moving "up" words with chance down / (up + down) keeps each document's expected share.
        if draws[i] * (up + down) < down:
            shares[held] = 1.0 if up == room_up else shares[held] + up / a
            shares[i] = 0.0 if up == b * share else share - up / b
        else:
            shares[held] = 0.0 if down == room_down else shares[held] - down / a
            shares[i] = 1.0 if down == b * (1 - share) else share + down / b
        if not 0 < shares[held] < 1:
            held = i if 0 < shares[i] < 1 else -1
    return np.array(shares), held


def _round(rows: DataFrame, groups: int, seed: int) -> DataFrame:
    """Settle the rows of each source in groups dealt out by a hash of the document."""
    keys = ["source_no", "part"]

    def settled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in whole_groups(batches, keys):
            bounds = group_bounds(frame, keys)
            share = frame["share"].to_numpy(copy=True)
            size = (frame["size"] * frame["repeats"]).to_numpy()
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                rng = np.random.default_rng([seed, *frame[keys].iloc[start].tolist()])
                share[start:end], _ = settle(size[start:end], share[start:end], rng)
            yield pa.RecordBatch.from_pandas(frame.assign(share=share), schema=schema, preserve_index=False)

    from pyspark.sql.pandas.types import to_arrow_schema
    part = F.pmod(F.xxhash64("doc_id", "text_hash"), F.ceil(F.col("rows") / groups)).cast("long")
    dealt = rows.withColumn("part", part)
    schema = to_arrow_schema(dealt.schema)
    return (dealt.repartition(*keys).sortWithinPartitions(*keys, F.desc("size"), "doc_id", "text_hash")
            .mapInArrow(settled, dealt.schema).drop("part"))


def copies(documents: DataFrame, seed: int = 11) -> DataFrame:
    """How often the mix takes each document.

    One row per different (doc_id, text, source) with ``repeats``, the rows it
    stands for, its ``size`` in words, ``source_size``, ``target`` and
    ``copies``, from 0 to MOST_COPIES, for each of these rows. Null texts count
    as empty; a document without words is never taken.
    """
    units = (documents.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                              F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
             .groupBy("doc_id", "source", "text_hash", "size").agg(F.count("*").alias("repeats")))
    units = stored(units, "mixing-units")
    targets = source_targets(units.select("source", (F.col("size") * F.col("repeats")).alias("size")))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (units.join(targets, units["source"].eqNullSafe(targets["source"])).drop(targets["source"])
            .withColumn("whole", F.floor(ratio)).withColumn("share", F.when(F.col("size") > 0, ratio - F.floor(ratio))
                                                             .otherwise(0.0))
            .withColumn("rows", F.col("documents")).drop("documents"))
    largest = targets.agg(F.max("documents")).first()[0] or 0
    undecided = (F.col("share") > 0) & (F.col("share") < 1)
    done = []
    while True:
        rows = stored(_round(rows, GROUP_ROWS, seed + len(done)), "mixing-round")
        if largest <= GROUP_ROWS:
            break
        done.append(rows.where(~undecided))
        largest = -(-largest // GROUP_ROWS)
        rows = rows.where(undecided).withColumn("rows", F.ceil(F.col("rows") / GROUP_ROWS))
    for part in done:
        rows = rows.unionAll(part)
    # The last undecided document of a source goes to the nearer whole number.
    return rows.select("doc_id", "source", "text_hash", "size", "repeats", "source_size", "target",
                       F.when(F.col("size") > 0, F.col("whole") + F.round("share")).otherwise(0)
                       .cast("int").alias("copies"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken."""
    taken = copies(documents).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_hash").alias("_hash"), "copies")
    same = (documents["doc_id"].eqNullSafe(taken["_id"]) & documents["source"].eqNullSafe(taken["_source"])
            & (F.xxhash64(documents["text"]) == taken["_hash"]))
    return (documents.join(taken, same)
            .select(*(documents[c] for c in documents.columns),
                    F.explode(F.array_repeat(F.lit(0), taken["copies"])).alias("_copy")).drop("_copy"))

"""Repair of the order of roles in conversations, at the least cost of edits.

A good conversation has an optional system turn, then turns of user and
assistant in pairs, or nothing at all. Each turn is kept, deleted or given
another role, and empty turns can be inserted. Costs are added up from the
end: what the rest of a conversation costs depends only on the role before it.
These backward costs are stored at checkpoints alone, about as many as the
square root of the turns; a walk from the start computes them anew for one
stretch at a time and takes the cheapest edit, the first by letter among equals.

Conversations are cut where Spark's sorted partitions end, so a very long one
is worked on by many tasks. Only its pieces' costs, at most two pieces for each
partition, meet on the driver.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropscope.llm.tables import stored

WORDLESS = r"^[\x20\x09-\x0D]*\z"
UNFINISHED = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"
#: What edits cost, and what a truncated turn costs that stays.
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: Where a repaired conversation may stand: at its start, or after a turn with the role of this initial.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = "sua"
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
_AFTER_EDIT = (USER, USER, ASSISTANT, USER)
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Turns that may be neighbours, by their initials.
ALLOWED = ("su", "ua", "au")
_FAR = 1 << 40
_AT_END = (0, _FAR, _FAR, 0)

# A turn is one letter: A to D without fault, E to H truncated, I to L to be deleted; within each
# four, for the initials s, u, a and any other.
_FAULTLESS, _TRUNCATED, _DOOMED = 0, 4, 8


def _letter(fault: int, role: Column) -> Column:
    place = F.position(F.substring(role, 1, 1), F.lit(INITIALS))
    return F.char(F.lit(65 + fault) + F.when((role == "") | (place == 0), 3).otherwise(place - 1))


def _with_inserts(costs: tuple) -> tuple:
    """Costs before a turn if turns may be inserted there; two are the most that can help."""
    for _ in range(3):
        costs = tuple(min(cost, INSERT + costs[_AFTER_EDIT[state]]) for state, cost in enumerate(costs))
    return costs


def _choices(turn: str, state: int, after: tuple) -> Iterator[tuple[int, str, int]]:
    """Cost, letter and next state of what can be done with a turn, in the order of the letters."""
    code = ord(turn) - 65
    yield DELETE + after[state], "D", state
    if code < _DOOMED:
        stay = TRUNCATED if code >= _TRUNCATED else 0
        kept = _KEPT.get((state, (INITIALS + "?")[code % 4]))
        if kept is not None:
            yield stay + after[kept], "K", kept
        yield stay + RELABEL + after[_AFTER_EDIT[state]], "R", _AFTER_EDIT[state]


@functools.cache
def _backward(turn: str, after: tuple) -> tuple[int, tuple]:
    """Costs before a turn from those after it: their least, and what each is above it."""
    costs = _with_inserts(tuple(min(c for c, _, _ in _choices(turn, state, after)) for state in range(4)))
    least = min(costs)
    return least, tuple(min(c - least, _FAR) for c in costs)


@functools.cache
def _edits(turn: str | None, state: int, after: tuple) -> tuple[str, int]:
    """The letters at a turn, inserted turns before it included, and the state behind it."""
    letters = ""
    while True:
        if turn is None:
            options = [(after[state], "", state)]
        else:
            options = [*_choices(turn, state, after)]
        insert = INSERT + (_with_inserts(after) if turn is None else _before(turn, after))[_AFTER_EDIT[state]]
        cost, letter, then = min(options, key=lambda o: (o[0], o[1]))
        # An insertion comes after a deletion and before the other letters.
        if insert < cost or (insert == cost and letter > "I"):
            letters, state = letters + "I", _AFTER_EDIT[state]
            continue
        return letters + letter, then


def _before(turn: str, after: tuple) -> tuple:
    least, above = _backward(turn, after)
    return tuple(least + cost for cost in above)


def total_costs(turns: str, after: tuple) -> tuple:
    """Costs before some turns, from those after them."""
    total = 0
    for turn in reversed(turns):
        least, after = _backward(turn, after)
        total += least
    return tuple(total + cost for cost in after)


def walk(turns: str, state: int, after: tuple) -> tuple[list[str], int]:
    """The letters at each turn, and the state behind the last.

    ``after`` has the costs behind the turns; with ``_AT_END`` letters for turns
    inserted at the end follow as one more item.
    """
    low = min(after)
    at_end, after = after == _AT_END, _with_inserts(tuple(cost - low for cost in after))
    stretch = max(1, math.isqrt(len(turns)))
    checkpoints = [after]
    for end in range(len(turns), stretch, -stretch):
        for turn in reversed(turns[end - stretch:end]):
            after = _backward(turn, after)[1]
        checkpoints.append(after)
    letters, first = [], 0
    while checkpoints:
        after = checkpoints.pop()
        end = len(turns) - stretch * len(checkpoints)
        behind = [after]
        for turn in reversed(turns[first + 1:end]):
            behind.append(_backward(turn, behind[-1])[1])
        for turn in turns[first:end]:
            edit, state = _edits(turn, state, behind.pop())
            letters.append(edit)
        first = end
    if at_end:
        edit, state = _edits(None, state, _AT_END)
        letters.append(edit)
    return letters, state


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Different turns (conv_id, turn, role, text) with ``copies`` and their ``place`` in the order of all.

    Conversations follow each other; their turns go by ``turn``, nulls first,
    then by role and text. Null roles and texts are read as one space.
    """
    space = F.lit(" ")
    rows = (turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
            .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")))
    # The start of a text is enough to deal the rows out; within a partition whole texts are sorted.
    dealt = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 100))
    return stored(dealt.sortWithinPartitions("conv_id", "turn", "role", "text")
                  .withColumn("place", F.monotonically_increasing_id()), "repair-turns")


def with_faults(rows: DataFrame) -> DataFrame:
    """Ordered turns as place, conv_id, copies, role and ``fault``: blank, duplicate, truncated or null.

    A turn is a duplicate if an earlier one has its role and text. The further
    copies of a turn are duplicates too, unless they are blank.
    """
    light = rows.select("conv_id", "place", "copies", "role", F.rlike("text", F.lit(WORDLESS)).alias("blank"),
                        F.rlike("text", F.lit(UNFINISHED)).alias("unfinished"), F.md5("text").alias("hash"))
    light = stored(light, "repair-light")
    first = light.groupBy("conv_id", "role", "hash").agg(F.min("place").alias("first")).select("first")
    fault = (F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate")
             .when(F.col("unfinished"), "truncated"))
    return light.join(first, light["place"] == first["first"], "left").select(
        "conv_id", "place", "copies", "role", fault.alias("fault"))


def _pieces(faults: DataFrame) -> DataFrame:
    """conv_id, piece, places and codes: a conversation's turns within one sorted partition, as letters."""
    doomed = F.col("fault").isin("blank", "duplicate")
    letter = (F.when(F.coalesce(doomed, F.lit(False)), _letter(_DOOMED, F.col("role")))
              .when(F.col("fault") == "truncated", _letter(_TRUNCATED, F.col("role")))
              .otherwise(_letter(_FAULTLESS, F.col("role"))))
    code = F.concat(letter, F.repeat(_letter(_DOOMED, F.col("role")), (F.col("copies") - 1).cast("int")))
    # The upper bits of a place number the partition.
    rows = faults.select("conv_id", F.shiftright("place", 33).alias("piece"), F.struct("place", code.alias("code")).alias("t"))
    held = rows.groupBy("conv_id", "piece").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return held.select("conv_id", "piece", F.col("t.place").alias("places"), F.col("t.code").alias("codes"))


def _illegal(turns: str) -> int:
    roles = np.frombuffer(turns.encode(), np.uint8) - 65 & 3
    allowed = np.zeros((4, 4), bool)
    for before, after in ALLOWED:
        allowed[INITIALS.index(before), INITIALS.index(after)] = True
    return int((~allowed[roles[:-1], roles[1:]]).sum())


def _joints(pieces: DataFrame) -> dict[tuple, tuple[int, tuple, str]]:
    """For each piece of a cut conversation its first state, the costs behind it and the turn before it."""
    cut = pieces.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("conv_id").alias("id"))
    if cut.isEmpty():
        return {}
    cut = pieces.join(cut, F.col("conv_id").eqNullSafe(F.col("id")), "left_semi")

    @F.udf("array<array<long>>")
    def across(codes):
        """Costs from each first state (rows) to each last one."""
        turns = "".join(codes)
        ends = [total_costs(turns, tuple(0 if s == end else _FAR for s in range(4))) for end in range(4)]
        return [[*costs] for costs in zip(*ends, strict=True)]

    ends = F.concat(F.substring(F.element_at("codes", 1), 1, 1), F.right(F.element_at("codes", -1), F.lit(1)))
    # A sorted partition cuts its first and its last conversation only, so these are few rows.
    found = sorted(cut.select("conv_id", "piece", across("codes"), ends).collect(),
                   key=lambda r: (r[0] is not None, r[0], r[1]))
    behind = {}
    for conversation, parts in itertools.groupby(found, key=lambda r: r[0]):
        after = _AT_END
        for _, piece, costs, _ in reversed([*parts]):
            behind[conversation, piece] = after
            after = tuple(min(c + a for c, a in zip(row, _with_inserts(after), strict=True)) for row in costs)

    @F.udf("array<int>")
    def states(conversation, piece, codes):
        """The state behind a piece for each state before it."""
        return [walk("".join(codes), state, behind[conversation, piece])[1] for state in range(4)]

    last = {(r[0], r[1]): r[2] for r in cut.select("conv_id", "piece", states("conv_id", "piece", "codes")).collect()}
    joints = {}
    for _, parts in itertools.groupby(found, key=lambda r: r[0]):
        state, before = START, ""
        for conversation, piece, _, turns in parts:
            key = conversation, piece
            joints[key] = state, behind[key], before
            state, before = last[key][state], turns[-1]
    return joints


def repairs(pieces: DataFrame) -> DataFrame:
    """conv_id, piece, audit, cost, illegal and kept for each piece of a conversation.

    ``audit`` has one letter for each edit: D, I, K or R (deleted, inserted,
    kept, role changed). ``kept`` lists the turns of the repaired conversation as
    (place, part, role): part orders what stands at one place; the role is null
    where a turn keeps its own.
    """
    joints = _joints(pieces)

    @F.udf("audit string, cost long, illegal long, kept array<struct<place:long,part:int,role:string>>")
    def repair(conversation, piece, places, codes):
        state, after, before = joints.get((conversation, piece), (START, _AT_END, ""))
        turns = "".join(codes)
        letters, _ = walk(turns, state, after)
        kept, at, cost = [], 0, 0
        owners = [place for place, code in zip(places, codes, strict=True) for _ in code]
        for i, edits in enumerate(letters):
            place = owners[min(i, len(owners) - 1)]
            for letter in edits:
                at += 1
                cost += {"D": DELETE, "I": INSERT, "R": RELABEL, "K": 0}[letter]
                if letter in "KR" and _TRUNCATED <= ord(turns[i]) - 65 < _DOOMED:
                    cost += TRUNCATED
                if letter == "D":
                    continue
                role = None if letter == "K" else NEXT_ROLE[state]
                state = _KEPT[state, INITIALS[(ord(turns[i]) - 65) % 4]] if letter == "K" else _AFTER_EDIT[state]
                # Inserted turns have odd parts.
                kept.append((place, 2 * at + (letter == "I"), role))
        return "".join(letters), cost, _illegal(before + turns), kept

    return pieces.select("conv_id", "piece", repair("conv_id", "piece", "places", "codes").alias("r")).select(
        "conv_id", "piece", "r.*")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired conversations, and a report on each.

    The first table has conv_id, place, part, role and text; a conversation's
    turns go by place and part. The second has conv_id, gaps (turn numbers
    missing between the least and the greatest), the turns found blank, duplicate
    and truncated, illegal (neighbours whose roles may not follow each other),
    cost and audit. A conversation without turns is in neither. A null conv_id
    is a conversation of its own.
    """
    rows = ordered_turns(turns)
    faults = stored(with_faults(rows), "repair-faults")
    done = stored(repairs(_pieces(faults)), "repair-pieces")
    kept = done.select("conv_id", F.explode("kept").alias("k")).select("conv_id", "k.*")
    own = rows.select(F.col("place").alias("own"), F.col("role").alias("own_role"), "text")
    # An inserted turn takes no text, so it needs no partner.
    repaired = kept.join(own, (F.col("place") == F.col("own")) & (F.col("part") % 2 == 0), "left").select(
        "conv_id", "place", "part", F.coalesce("role", "own_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    count = lambda fault: F.sum(F.when(F.col("fault") == fault, F.col("copies")).otherwise(0))
    further = F.sum(F.when(F.coalesce(F.col("fault") == "truncated", F.lit(True)), F.col("copies") - 1).otherwise(0))
    found = faults.groupBy("conv_id").agg(
        count("blank").alias("blank"), (count("duplicate") + further).alias("duplicate"),
        F.count(F.when(F.col("fault") == "truncated", 1)).alias("truncated"))
    numbers = (rows.groupBy("conv_id", "turn").agg(F.count("*")).groupBy("conv_id")
               .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")))
    audits = done.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "audit"))), lambda p: p["audit"]), "")
        .alias("audit"))
    for other in (found, audits):
        other = other.withColumnRenamed("conv_id", "_id")
        numbers = numbers.join(other, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
    return repaired, numbers


def digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its repaired turns, ``role:text`` joined by line feeds.

    A digest needs its turns one after the other, so one task reads a whole
    conversation, batch by batch.
    """
    def digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, digest = None, None
        for batch in batches:
            ids, found = batch.column("conv_id").to_pylist(), []
            for key, line in zip(ids, batch.column("line").to_pylist(), strict=True):
                if digest is not None and key == held:
                    digest.update(b"\n" + line.encode())
                    continue
                if digest is not None:
                    found.append((held, digest.hexdigest()))
                held, digest = key, hashlib.sha256(line.encode())
            yield _table(found)
        if digest is not None:
            yield _table([(held, digest.hexdigest())])

    def _table(found: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()),
                                           pa.array([f[1] for f in found], pa.string())], ["conv_id", "sha256"])

    lines = repaired.select("conv_id", "place", "part", F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
            .mapInArrow(digested, "conv_id long, sha256 string"))

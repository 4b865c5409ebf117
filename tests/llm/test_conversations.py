"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq

import numpy as np
import pytest

from dropscope.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, codes int"
AFTER = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
BLANKS = " \t\n\v\f\r"


def _cheapest(turns):
    """Report and digest of one conversation by searching edits from the cheapest on, ties by letter."""
    turns = sorted(((t, r or " ", x or (" " if x is None else x)) for t, r, x in turns),
                   key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, faults = set(), []
    for _, role, text in turns:
        core = text.strip(BLANKS)
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else
                      "truncated" if core[-1] not in ".!?" else "")
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    numbers = {t[0] for t in turns if t[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in (0, 3):
            break
        for name in ("user", "assistant"):
            if name[0] in AFTER[state]:
                heapq.heappush(heap, (cost + 5, audit + "I", i, AFTER[state][name[0]], (*out, name + ":")))
        if i == len(turns):
            continue
        _, role, text = turns[i]
        heapq.heappush(heap, (cost + 2, audit + "D", i + 1, state, out))
        if faults[i] in ("", "truncated"):
            stay = cost + 5 * bool(faults[i])
            for letter, name in (("K", role), ("R", "user"), ("R", "assistant")):
                if name[:1] in AFTER[state]:
                    heapq.heappush(heap, (stay + (letter == "R"), audit + letter, i + 1, AFTER[state][name[0]],
                                          (*out, f"{name}:{text}")))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def _made_up(rng, conversations):
    """Made-up turns with blank, repeated, cut and misplaced ones; some without number, role or text."""
    rows = []
    for conversation in [*range(conversations), None]:
        for turn in range(int(rng.integers(1, 9))):
            role = [*["user", "assistant"] * 4, "system", "tool", None][rng.integers(0, 11)]
            text = ["", " \n", None, "Same.", "Cut", "Cut off \n", " ", *[f"Said {rng.integers(0, 9)}."] * 6][rng.integers(0, 13)]
            number = [turn, turn, turn, turn + 3, None][rng.integers(0, 5)]
            rows += [(conversation, number, role, text, "x", 1)] * int(rng.integers(1, 3))
    return rows


def _compare(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    repaired, report = repair.repair(turns)
    digests = {r["conv_id"]: r["sha256"] for r in repair.digests(repaired).collect()}
    found = {r["conv_id"]: (*(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")),
                            digests.get(r["conv_id"], hashlib.sha256(b"").hexdigest())) for r in report.collect()}
    grouped = {}
    for row in rows:
        grouped.setdefault(row[0], []).append(row[1:4])
    assert found == {key: _cheapest(turns) for key, turns in grouped.items()}


def test_repairs_are_the_cheapest(spark):
    _compare(spark, _made_up(np.random.default_rng(1), 150))


@pytest.fixture
def many_partitions(spark):
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    before = [spark.conf.get(n) for n in names]
    for name, value in zip(names, ("25", "false"), strict=True):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before, strict=True):
        spark.conf.set(name, value)


def test_a_conversation_may_span_partitions(spark, many_partitions):
    """One long made-up conversation, cut by the sort into some twenty pieces."""
    rng = np.random.default_rng(4)
    roles = rng.choice(["user", "assistant", "system"], 400, p=[0.5, 0.45, 0.05])
    rows = [(7, int(i), str(role), ["Cut", "Same.", f"Said {i}."][min(2, int(rng.integers(0, 6)))], "x", 1)
            for i, role in enumerate(roles)]
    _compare(spark, [*rows, *_made_up(rng, 5)])


def test_no_conversations(spark):
    repaired, report = repair.repair(spark.createDataFrame([], SCHEMA))
    assert repaired.count() == report.count() == repair.digests(repaired).count() == 0

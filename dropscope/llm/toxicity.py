"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds whole words and word stems that mark toxic texts among the
labelled ones. Its trie is intersected with the Levenshtein automata of its
terms; the result is one deterministic automaton that reads every word of a
text once, whatever the size of the lexicon. A hit counts differently inside
quotation marks, and by how many other hits lie in the window around it.

Some stems turn up in clean texts now and then, but fill toxic ones. One such
word says nothing; many of them in a text of that length say a lot.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropscope.llm.tables import labelled_sample, stored
from dropscope.llm.textbatch import chunks, look_up, words_of

#: Most labelled texts that the lexicon and the weights are learned from.
TRAINING_ROWS = 12_000
#: Most terms in the lexicon; those seen in most toxic texts come first.
LEXICON_TERMS = 200
#: Whole words from this length on also match with one edit.
FUZZY_LENGTH = 5
STEM_LENGTHS = (4, 5, 6, 7)
#: Words on either side of a hit that count as its context.
WINDOW = 8
QUOTES = [ord(c) for c in "\"“”„«»‹›‘‚"]
#: Log odds of a text being toxic before labels are seen: none, by hit, then by frequent doubtful words.
PRIOR = np.array([-3.0, 4.0, 1.5, 0.5, 0.3, 1.0, 0.5])
COUNTS = ("exact", "edited", "quoted", "quoted_edited", "together", "doubtful", "words")


class Automaton(NamedTuple):
    """Transitions by state and character class; state 0 is dead, 1 the start."""

    classes: np.ndarray   # class of each code point below 65,536
    steps: np.ndarray     # next state
    at_end: np.ndarray    # edits + 1 of the best term that a word ending here matches, or 0
    anywhere: np.ndarray  # 1 where a stem has been read in full, 3 for a doubtful one, or 0


class ToxicityModel(NamedTuple):
    automaton: Automaton
    weights: np.ndarray
    terms: tuple[str, ...]
    usual: float  # share of doubtful words in clean texts


def compile_lexicon(terms: list[str]) -> Automaton:
    """The automaton of all terms.

    One that ends in ``*`` is a stem and matches exactly, as does one that ends in ``?``, a doubtful stem.
    """
    children: list[dict[str, int]] = [{}]
    allowed, word_end, stem_end = [0], [-1], [0]
    for term in terms:
        letters, stem = term.rstrip("*?"), {"*": 1, "?": 3}.get(term[-1], 0)
        edits = int(not stem and len(letters) >= FUZZY_LENGTH)
        node = 0
        for c in letters:
            allowed[node] = max(allowed[node], edits)
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
                allowed.append(0)
                word_end.append(-1)
                stem_end.append(0)
            node = children[node][c]
        allowed[node] = max(allowed[node], edits)
        if stem:
            stem_end[node] = stem
        else:
            word_end[node] = edits
    letters = sorted({c for node in children for c in node if ord(c) < 1 << 16})
    classes = np.zeros(1 << 16, np.int64)
    classes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)

    def closed(pairs: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """With what leaving out a letter of a term reaches; of one node only the fewest edits."""
        best: dict[int, int] = {}
        open_pairs = list(pairs)
        while open_pairs:
            node, edits = open_pairs.pop()
            if edits <= allowed[node] and edits < best.get(node, 2):
                best[node] = edits
                open_pairs += [(child, edits + 1) for child in children[node].values()]
        return frozenset(best.items())

    start = closed({(0, 0)})
    states, steps = {frozenset(): 0, start: 1}, [[0] * (len(letters) + 1)]
    order = [start]
    for state in order:
        row = []
        for c in [None, *letters]:
            after = set()
            for node, edits in state:
                if c in children[node]:
                    after.add((children[node][c], edits))
                after.add((node, edits + 1))
                after.update((child, edits + 1) for child in children[node].values())
            after = closed(after)
            if after not in states:
                states[after] = len(states)
                order.append(after)
            row.append(states[after])
        steps.append(row)
    at_end, anywhere = np.zeros(len(states), np.int8), np.zeros(len(states), np.int8)
    for state, k in states.items():
        ends = [edits + 1 for node, edits in state if edits <= word_end[node]]
        at_end[k] = min(ends, default=0)
        anywhere[k] = max((stem_end[node] for node, edits in state if not edits), default=0)
    return Automaton(classes, np.array(steps, np.int32), at_end, anywhere)


def match_words(codes: np.ndarray, start: np.ndarray, end: np.ndarray, automaton: Automaton) -> np.ndarray:
    """For each lower-case word: 0 for no match, 1 for an exact one, 2 for one edit, 3 for a doubtful stem."""
    found = np.zeros(len(start), np.int8)
    word = np.flatnonzero(start < end)
    state = np.ones(len(word), np.int32)
    at = 0
    while len(word):
        code = codes[start[word] + at]
        kind = np.where(code < 1 << 16, automaton.classes[code & 0xFFFF], 0)
        state = automaton.steps[state, kind]
        at += 1
        stem = automaton.anywhere[state] > 0
        found[word[stem]] = automaton.anywhere[state[stem]]
        over = start[word] + at == end[word]
        last = over & ~stem
        found[word[last]] = automaton.at_end[state[last]]
        live = (state > 0) & ~stem & ~over
        word, state = word[live], state[live]
    return found


def hits(texts: list, automaton: Automaton) -> np.ndarray:
    """Per text: exact, one-edit, quoted exact, quoted one-edit hits, most in a window, doubtful ones, words."""
    w = words_of(texts)
    n = len(w.text_start) - 1
    alnum = look_up("isalnum", w.codes)
    # Punctuation around a word isn't part of it.
    spot = np.flatnonzero(alnum)
    out = np.zeros((n, len(COUNTS)))
    out[:, 6] = np.bincount(w.text, minlength=n)
    if not len(spot):
        return out
    at, to = np.searchsorted(spot, w.start), np.searchsorted(spot, w.end)
    some = at < to
    start = np.where(some, spot[np.minimum(at, len(spot) - 1)], w.start)
    end = np.where(some, spot[to - 1] + 1, w.start)
    kind = match_words(w.lower, start, end, automaton)
    doubtful = np.flatnonzero(kind == 3)
    out[:, 5] = np.bincount(w.text[doubtful], minlength=n)
    hit = np.flatnonzero((kind > 0) & (kind < 3))
    # A hit is quoted if the marks before it in its text are odd in number and one closes it in the window.
    marks = np.isin(w.codes, QUOTES)
    before = np.concatenate([[0], np.cumsum(marks)])
    text = w.text[hit]
    far = np.minimum(np.searchsorted(w.text, text, "right") - 1, hit + WINDOW)
    odd = (before[start[hit]] - before[w.text_start[text]]) % 2 == 1
    quoted = odd & (before[w.end[far]] > before[start[hit]])
    for column, chosen in enumerate((~quoted & (kind[hit] == 1), ~quoted & (kind[hit] == 2),
                                     quoted & (kind[hit] == 1), quoted & (kind[hit] == 2))):
        out[:, column] = np.bincount(text[chosen], minlength=n)
    if len(hit):
        first = np.maximum(np.searchsorted(hit, hit - WINDOW), np.searchsorted(text, text))
        np.maximum.at(out[:, 4], text, np.where(quoted, 0, np.arange(len(hit)) - first))
    return out


def evidence(counts: np.ndarray, usual: float) -> np.ndarray:
    """What ``hits`` say about each text: logarithms of the counts and of the surprise at the doubtful words.

    The surprise is the log likelihood ratio of their number against the
    number that a clean text of the same length holds on average; a single one is none.
    """
    seen, expected = counts[:, 5], np.maximum(counts[:, 6], 1) * usual
    surprise = np.where(seen > np.maximum(expected, 1), seen * np.log(np.maximum(seen, 1e-9) / expected) - seen + expected, 0)
    return np.log1p(np.column_stack([counts[:, :5], surprise]))


def learn_terms(sample: DataFrame, limit: int = LEXICON_TERMS) -> list[str]:
    """Words and stems (``*``) that occur in toxic texts far more often than chance allows.

    Words that a chosen term begins, or that begin one, come on top of ``limit``.
    So do doubtful stems (``?``): clean texts hold them too, but seldom in more than one word.
    """
    words = F.array_sort(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")))
    sample = sample.select("label", words.alias("words"))
    # Near copies of one text would make its own words look telling; they mostly share a min-hash of long words.
    for seed in (1, 2):
        hashes = F.transform(F.filter("words", lambda w: F.length(w) > 5), lambda w: F.xxhash64(w, F.lit(seed)))
        sample = (sample.withColumn("least", F.coalesce(F.array_min(hashes), F.xxhash64("words")))
                  .dropDuplicates(["label", "least"]).drop("least"))
    sample = stored(sample, "toxicity-words")

    def stems(size: int) -> Column:
        longer = F.filter("words", lambda w: F.length(w) > size)
        return F.array_distinct(F.transform(longer, lambda w: F.concat(F.substring(w, 1, size), F.lit("*"))))

    def shared_stems(size: int) -> Column:
        """Stems of two or more different words; these are neighbours, as the words are in order."""
        def same(w: Column, i: Column) -> Column:
            before = F.get("words", i - 1)
            return (F.length(w) > size) & (F.substring(w, 1, size) == F.substring(before, 1, size))
        again = F.filter("words", same)
        return F.array_distinct(F.transform(again, lambda w: F.concat(F.substring(w, 1, size), F.lit("?"))))

    whole = F.filter("words", lambda w: F.length(w).between(3, 40))
    terms = F.concat(whole, *map(stems, STEM_LENGTHS), *map(shared_stems, STEM_LENGTHS))
    counted = (sample.select("label", F.explode(terms).alias("term"))
               .groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("texts")))
    totals = sample.agg(F.sum("label"), F.count("*")).first()
    toxic, texts = totals[0] or 0, totals[1]
    if not 0 < toxic < texts:
        return []
    # How often chance alone would put that many texts on the toxic side, over all terms tried.
    surprise = F.col("toxic") * float(np.log(texts / toxic))
    clean_share = F.when(F.col("term").endswith("?"), 0.3).otherwise(0.03)
    rows = (counted.where((F.col("texts") - F.col("toxic") <= clean_share * F.col("toxic")) & (surprise > 14))
            .orderBy(F.desc("toxic"), F.length("term").desc(), "term").limit(20 * limit).collect())
    chosen: list[str] = []
    beside: list[str] = []
    doubtful: list[str] = []
    for row in sorted(rows, key=lambda r: (-r["toxic"], r["term"].endswith("*"), -len(r["term"]), r["term"])):
        if row["term"].endswith("?"):
            doubtful.append(row["term"])
            continue
        term, same = row["term"], [t for t in chosen if t[:4] == row["term"][:4]]
        covered = any(term.startswith(t.rstrip("*")) or t.startswith(term.rstrip("*")) for t in same)
        if covered and not term.endswith("*"):
            # A stem matches exactly only; the word itself also matches with one edit.
            beside.append(term)
        elif not covered and len(chosen) < limit:
            chosen.append(term)
    # A doubtful stem takes the place of rarer terms that it begins.
    texts_with = {row["term"]: row["toxic"] for row in rows}
    some: list[str] = []
    for stem in doubtful:
        related = [t for t in [*chosen, *beside, *some]
                   if t.startswith(stem[:-1]) or stem.startswith(t.rstrip("*?"))]
        if len(some) < limit and all(t not in some and texts_with[t] < texts_with[stem] for t in related):
            chosen = [t for t in chosen if t not in related]
            beside = [t for t in beside if t not in related]
            some.append(stem)
    return chosen + beside + some


def fit_weights(found: np.ndarray, labels: np.ndarray, strength: float = 0.5) -> np.ndarray:
    """Logistic weights for the hit counts, drawn towards PRIOR where labels say little."""
    x = np.hstack([np.ones((len(found), 1)), found])

    def loss(weights: np.ndarray) -> float:
        raw = x @ weights
        return float((np.logaddexp(0, raw) - labels * raw).sum() + strength / 2 * ((weights - PRIOR) ** 2).sum())

    weights = PRIOR.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + strength * (weights - PRIOR)
        curve = (x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(PRIOR))
        step = np.linalg.solve(curve, slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights - step
    # A hit never speaks for a text.
    return np.concatenate([weights[:1], np.maximum(weights[1:], 0)])


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS,
          parts: int = 4, held_out: int = 2) -> ToxicityModel:
    """Learn the lexicon and the weights from at most ``rows`` labelled texts.

    Without toxic labels the lexicon is empty and every text gets the same low score.
    """
    sample = stored(labelled_sample(documents, labels, "toxic", parts, held_out, rows), "toxicity-sample")
    terms = learn_terms(sample)
    automaton = compile_lexicon(terms)

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in chunks(frame["text"].tolist()):
                found = pd.DataFrame(hits(frame["text"].iloc[part].tolist(), automaton), columns=list(COUNTS))
                yield found.assign(label=frame["label"].iloc[part].to_numpy())

    # At most ``rows`` rows of numbers.
    counts = sample.mapInPandas(extract, ", ".join(f"{c} double" for c in COUNTS) + ", label int").toPandas()
    counts = counts.sort_values([*COUNTS, "label"])
    clean = counts[counts["label"] == 0]
    usual = float((clean["doubtful"].sum() + 0.5) / (clean["words"].sum() + 1000))
    found = evidence(counts[list(COUNTS)].to_numpy(), usual)
    return ToxicityModel(automaton, fit_weights(found, counts["label"].to_numpy(float)), tuple(terms), usual)


def score(text: Column, model: ToxicityModel) -> Column:
    """Probability between 0 and 1 that a text is toxic; a null or empty text has no hits."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        texts = texts.tolist()
        counts = [hits(texts[part], model.automaton) for part in chunks(texts)]
        found = evidence(np.vstack([np.zeros((0, len(COUNTS))), *counts]), model.usual)
        return pd.Series(1 / (1 + np.exp(-np.clip(model.weights[0] + found @ model.weights[1:], -30, 30))))

    return scored.asNondeterministic()(text)

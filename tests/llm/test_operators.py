"""Each operator against a brute-force version, on small rows with odd ones among them."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dropscope.llm import (decontamination, line_dedup, mixing, quality, repeated_passages,
                           similarity_join, token_files, toxicity, vector_search)
from dropscope.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, score double, set string"


def _text(rng, words):
    return " ".join("".join(rng.choice(list("abcdeé"), rng.integers(2, 7))) for _ in range(words))


def _rows():
    """Made-up documents: copies, near copies, shared lines, null, empty and long texts, repeated rows."""
    rng = np.random.default_rng(0)
    texts = [_text(rng, 60) for _ in range(20)]
    near = texts[3].split()
    near[30] = "changed"
    line = _text(rng, 12)
    texts += [texts[0], texts[0], " ".join(near), None, "", " \n\t ", "one", "one", "one two three", "x" * 5000,
              _text(rng, 4000), texts[5] + " " + texts[6], f"{line}\nshort\n{_text(rng, 30)}", f"{line}\n{line}x\nshort",
              "card 4111 1111 1111 1111, mail a.b@c.org or +1 (208) 555-1177 4284896609045836"]
    rows = [(i, t, "en", [None, "b", "a", "c"][i % 4], None, i, 0.5, "x") for i, t in enumerate(texts)]
    return [*rows, rows[1], rows[1], (None, texts[2], None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, empty):
    rows = [(r["doc_id"], (r["text"] or "").lower().split()) for r in docs.collect()]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for _, w in rows]
    links = [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets))
             for i, a in enumerate(sets)]
    got = similarity_join.near_duplicates(docs).collect()
    assert (Counter((r["doc_id"], r["n_links"]) for r in got)
            == Counter((i, n) for (i, _), n in zip(rows, links, strict=True)))
    classes = {r["doc_id"]: r["class_id"] for r in got if r["doc_id"] is not None}
    assert classes[20] == classes[21] == 0 and classes[22] == 3 and classes[27] == 26 and classes[23] == 23
    kept = similarity_join.one_of_each(docs)
    assert kept.columns == docs.columns
    ids = sorted(r["doc_id"] for r in kept.select("doc_id").collect() if r["doc_id"] is not None)
    assert len(ids) == len(set(ids)) and not {20, 21, 22, 27} & set(ids) and {0, 1, 3, 23, 24, 26} <= set(ids)
    assert similarity_join.near_duplicates(empty).count() == 0


def test_exact_links_of_a_large_group():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 60, 50).astype(np.uint64)) for _ in range(40)]
    got = similarity_join.exact_links(sets)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            assert got[i, j] == (i != j and len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b)))


def test_repeated_passages_match_all_windows(docs, empty):
    rows = docs.collect()
    data = [(r["text"] or "").encode() for r in rows]
    seen = Counter(d[p:p + 200] for d in data for p in range(len(d) - 199))
    want = Counter()
    for row, d in zip(rows, data, strict=True):
        gone = np.zeros(len(d), bool)
        for p in range(len(d) - 199):
            if seen[d[p:p + 200]] > 1:
                gone[p:p + 200] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want[row["doc_id"], len(d), int(gone.sum()), runs, np.frombuffer(d, np.uint8)[~gone].tobytes()] += 1
    got = repeated_passages.without_repeats(docs).collect()
    assert Counter((*r[:4], bytes(r["kept"])) for r in got) == want
    assert repeated_passages.without_repeats(empty).count() == 0


def test_edit_distance_in_sql(spark):
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("ab"), rng.integers(0, 7))) for _ in range(60)]
    pairs = spark.createDataFrame([(a, b) for a in words for b in words], "a string, b string")
    for edits in (1, 2):
        near = line_dedup.within_edits(F.col("a"), F.col("b"), edits)
        assert pairs.where(near != (F.levenshtein("a", "b") <= edits)).count() == 0


def test_repeated_lines(docs, empty):
    got = {r["doc_id"]: r for r in line_dedup.without_repeated_lines(docs).collect()}
    # Document 32 holds all lines first; 33 repeats one as it is and with one more letter, and a short one.
    assert got[32]["n_removed"] == 0 and got[33]["n_removed"] == 3 and got[33]["text"] == ""
    assert got[26]["n_removed"] == 0 and got[27]["n_removed"] == 1 and got[28]["text"] == "one two three"
    assert got[23]["text"] is None and got[23]["n_lines"] == 0 and got[20]["text"] == ""
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_lines_near_for_their_length(spark):
    """The longer the line, the more edits it may be away from an earlier one."""
    rng = np.random.default_rng(14)
    lines = [_text(rng, words)[:size] for words, size in ((20, 40), (40, 101), (90, 250), (200, 801)) for _ in range(8)]
    for line in lines[:]:
        for edits in (len(line) // 25, len(line) // 25 + 2):
            # Made-up misspellings, spread over the line as evenly as can be.
            letters = list(line)
            for k, at in enumerate(np.linspace(0, len(line) - 1, edits + 2).astype(int)[1:-1]):
                letters[at] = ("", "#", letters[at] + "#")[k % 3]
            lines.append("".join(letters))
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    a, b = (table.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    longer = F.greatest(F.length("text_a"), F.length("text_b"))
    near = a.join(b, F.col("a") < F.col("b")).where(F.levenshtein("text_a", "text_b") <= F.floor(longer / 25))
    want = {r["b"] for r in near.collect()}
    assert set(range(32, 96, 2)) <= want and len(want) < 64
    got = line_dedup.without_repeated_lines(table).where("n_removed = 1").collect()
    assert {r["doc_id"] for r in got} == want


def test_mix_reaches_targets(docs, empty):
    got = mixing.copies(docs).collect()
    words = {(r["doc_id"], r["source"]): len(re.findall(mixing.WORD, r["text"] or "")) for r in docs.collect()}
    assert all(r["size"] == words[r["doc_id"], r["source"]] and 0 <= r["copies"] <= 3 for r in got)
    assert sum(r["repeats"] for r in got) == docs.count()
    targets = {r["source"]: (r["target"], r["source_size"]) for r in got}
    assert abs(sum(t for t, _ in targets.values()) - sum(s for _, s in targets.values())) < 1e-6
    assert sorted(map(tuple, mixing.copies(docs).collect()), key=str) == sorted(map(tuple, got), key=str)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] * r["repeats"] for r in got)
    assert mixing.copies(empty).count() == 0


def test_rounding_keeps_the_sum():
    rng = np.random.default_rng(6)
    size, share = rng.integers(1, 100, 500), rng.random(500)
    out, held = mixing.settle(size, share, rng)
    assert abs((size * out).sum() - (size * share).sum()) < 1e-6
    assert all(x in (0, 1) for i, x in enumerate(out) if i != held)


def test_nearest_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    held = rng.normal(size=(300, 16)).astype("float32")
    held[20:60] = held[0]  # made-up ties
    rows = [(i, v.tolist()) for i, v in enumerate(held)]
    rows += [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (503, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    got = defaultdict(list)
    for r in vector_search.nearest(table, "vec_id % 50 = 0").orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    unit = held.astype(float) / np.linalg.norm(held.astype(float), axis=1, keepdims=True)
    for q in range(0, 300, 50):
        score = (unit @ unit[q]).round(12)
        assert got[q] == sorted((i for i in range(300) if i != q), key=lambda i: (-score[i], i))[:5]
    assert vector_search.nearest(table.limit(0), "true").count() == 0


def test_token_files_round_trip(spark, docs, empty):
    from tokenizers import Tokenizer
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(token_files.tokenizer_path())
    for table in (docs, empty):
        path = run_dir(spark, "token-test")
        token_files.write_token_files(table, path, token_files.tokenizer_path())
        got = token_files.checksums(token_files.read_token_files(spark, path)).orderBy("start").collect()
        start = 0
        rows = sorted(table.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"]))
        for row, found in zip(rows, got, strict=True):
            ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [1]
            assert tuple(found) == (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
            start += len(ids)


def test_leaks_are_found_and_removed(spark, docs, empty):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    item = " ".join(texts[7].split()[10:40])
    items = spark.createDataFrame([(1, item), (2, _text(np.random.default_rng(99), 30)), (3, None), (4, "one"), (1, item)],
                                  "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(docs, items).collect()} == {(7, 1)}
    assert decontamination.without_leaks(docs, items).count() == docs.count() - 1
    assert decontamination.leaks(empty, items).count() == decontamination.leaks(docs, items.limit(0)).count() == 0


def test_short_items_are_found_whole():
    # Made-up test items: a short question with its answer, one without spaces, a long one, and a single word.
    items = [(1, "Capital of Peru? Lima"), (2, "日本で一番高い山は何ですか富士山"), (3, " ".join("abcdefghijkl")), (4, "one")]
    texts = ["so: capital of peru? lima it is", "capital of Peru?", "Lima one", "質問、日本で一番高い山は何ですか富士山。", None]
    for chosen in (items, items[:1]):
        found = decontamination.search(texts, decontamination.build_index(chosen))
        assert [[f[0] for f in row] for row in found] == [[1], [], [], [2] if len(chosen) > 1 else [], []]


def _plain_leaks(texts, items):
    """Full BM25 of every passage against every item, one word at a time."""
    d = decontamination
    split = {i: t.lower().split() for i, t in items}
    mean = sum(map(len, split.values())) / len(split)
    holding = Counter(w for words in split.values() for w in set(words))
    found = {}
    for i, own in split.items():
        norm = d.K1 * (1 - d.B + d.B * len(own) / mean)
        weight = {w: math.log(1 + (len(split) - holding[w] + 0.5) / (holding[w] + 0.5)) * n * (d.K1 + 1) / (n + norm)
                  for w, n in Counter(own).items()}
        stride = 64
        while stride < len(own):
            stride *= 2
        cut = len(own) - max(d.ANSWER_WORDS, len(own) // 4)
        for k, text in enumerate(texts):
            words = text.lower().split()
            for at in range(0, len(words), stride):
                passage = words[at:at + 2 * stride]
                score = sum(x for w, x in weight.items() if w in set(passage)) / sum(weight.values())
                triples = set(zip(passage, passage[1:], passage[2:], strict=False))
                shares = [sum(t in triples for t in part) / len(part)
                          for part in (list(zip(x, x[1:], x[2:], strict=False)) for x in (own[:cut], own[cut:]))]
                if score >= d.THRESHOLD and min(shares) >= d.OVERLAP:
                    found[k, i] = max(found.get((k, i), 0), round(score, 9))
    return found


def test_leak_scores_equal_full_bm25(spark):
    """Neither dividing the items nor one very long item among them changes a score."""
    rng = np.random.default_rng(19)
    common = _text(rng, 40).split()
    items = [(i, " ".join(rng.permutation(_text(rng, 20).split() + list(rng.choice(common, 10))))) for i in range(80)]
    items.append((80, _text(rng, 900)))
    texts = []
    for i, item in items:
        words = item.split()
        for _ in range(i % 9):  # blur some copies, up to beyond recognition
            words[rng.integers(0, len(words))] = str(rng.choice(common))
        texts.append(" ".join([_text(rng, int(rng.integers(1, 150))), *words, _text(rng, 30)]))
    plain = _plain_leaks(texts, items)
    assert 40 < len(plain) < 80
    table = spark.createDataFrame(items, "item_id long, text string")
    for most in (1000, decontamination.INDEX_WORDS):
        found = {}
        for index in decontamination.indexes(table, most):
            for k, rows in enumerate(decontamination.search(texts, index)):
                found.update({(k, r[0]): round(r[1], 9) for r in rows})
        assert found == plain


def _labelled(spark, docs, column, bad):
    labels = [(i, int(bad(i))) for i in range(200)]
    return spark.createDataFrame(labels, f"doc_id long, {column} int")


def test_classifiers_on_held_out_rows(spark):
    rng = np.random.default_rng(12)
    rows = []
    for i in range(200):
        words = _text(rng, 40).split()
        if i % 4 == 0:
            words = [w + "###" for w in words]
        if i % 4 == 1:
            words[rng.integers(0, 40)] = "nastyword"
        rows.append((i, " ".join(words)))
    table = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    model = quality.train(table, _labelled(spark, table, "quality", lambda i: i % 4))
    scores = {r[0]: r[1] for r in table.select("doc_id", quality.score(F.col("text"), model)).collect()}
    held = [i for i in range(200) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all((scores[i] >= 0.3) == bool(i % 4) for i in held) and 0 <= scores[900] == scores[901] <= 1
    model = toxicity.train(table, _labelled(spark, table, "toxic", lambda i: i % 4 == 1))
    scores = {r[0]: r[1] for r in table.select("doc_id", toxicity.score(F.col("text"), model)).collect()}
    held = [i for i in range(200) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert all((scores[i] >= 0.3) == (i % 4 == 1) for i in held) and 0 <= scores[900] == scores[901] < 0.3
    none = _labelled(spark, table, "toxic", lambda i: False).limit(0).withColumn("quality", F.col("toxic"))
    assert toxicity.train(table, none).terms == () and quality.train(table, none).bias == 0


def test_lexicon_automaton():
    automaton = toxicity.compile_lexicon(["idiot", "bad", "lowei*"])
    counts = toxicity.hits(["An id1ot!", "idiott said", "bat bad.", 'he wrote "idiot" there', "loweinen", "lower", None],
                           automaton)
    assert (counts > 0)[:, :4].tolist() == [[False, True, False, False], [False, True, False, False],
                                            [True, False, False, False], [False, False, True, False],
                                            [True, False, False, False], [False] * 4, [False] * 4]


def test_misspelled_word_beside_its_stem(spark):
    """An inflected form makes the stem the commoner term; the word is still found with one edit."""
    rng = np.random.default_rng(16)
    # Made-up texts, half of the toxic ones with the inflected form.
    added = ["stupid"] * 40 + ["stupidity"] * 40 + [""] * 320
    rows = [(f"{_text(rng, 40)} {word}", int(word != "")) for word in added]
    terms = toxicity.learn_terms(spark.createDataFrame(rows, "text string, label int"))
    assert any(t.endswith("*") and "stupid".startswith(t[:-1]) for t in terms)
    counts = toxicity.hits(["you st0pid", "you stpid", "you stupid", "you study"], toxicity.compile_lexicon(terms))
    assert (counts > 0)[:, :2].tolist() == [[False, True], [False, True], [True, False], [False, False]]


def test_doubtful_stem(spark):
    """Made-up texts: clean ones hold a word of the stem now and then, toxic ones are full of them."""
    rng = np.random.default_rng(17)
    rows = []
    for i in range(400):
        toxic = i % 8 == 1
        words = _text(rng, 60).split()
        for k in range(6 if toxic else i % 5 == 0):
            words[9 * k] = "grobian" + "".join(rng.choice(list("abcdefgh"), 3))
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.drop("text"))
    assert model.terms == ("grobian?",)
    texts = [" ".join(r[1].split()[:60]) for r in rows[:80]] + [None, "", "grobianabc"]
    scores = [r[0] for r in spark.createDataFrame(list(enumerate(texts)), "i int, text string").orderBy("i")
              .select(toxicity.score(F.col("text"), model)).collect()]
    assert [x >= 0.3 for x in scores] == [i % 8 == 1 for i in range(80)] + [False] * 3


def test_hits_count_one_edit_words_like_brute_force():
    """Every word within one edit of a term is found, and no other."""
    rng = np.random.default_rng(18)
    terms = ["clown", "scumbag", "bad"]
    words = ["".join(rng.choice(list("clowns"), rng.integers(3, 8))) for _ in range(3000)] + ["scumbg", "bat", "bad"]
    words += [w[:k] + c + w[k + d:] for w in terms for k in range(len(w) + 1) for c in ("", "x", "o") for d in (0, 1, 2)]

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    counts = toxicity.hits(words, toxicity.compile_lexicon(terms))
    nearest = [min(edits(w, t) if len(t) >= toxicity.FUZZY_LENGTH else 2 * (w != t) for t in terms) for w in words]
    assert [(int(c[0]), int(c[1])) for c in counts] == [(int(n == 0), int(n == 1)) for n in nearest]

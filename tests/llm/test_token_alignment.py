"""Token alignment against comparing all token ends of each text."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os

import pytest
from pyspark.sql import functions as F

from dropscope.llm import token_alignment

SCHEMA = "doc_id long, text string, pairs string, block int"
TEXTS = ["plain words here", "plain words again", None, "", " ", "  two  spaces \n\n and lines\t", "don't tokenise 12345",
         "naïve café 🙂 𝔸 ﬁ", "<|endoftext|> and <s> are text", "a▁b", "x" * 3000, " " * 500 + "end", "\x00zero",
         "word " * 2000, "plain words here"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def _aligned(text, folder, tools={}):
    if not tools:
        import sentencepiece
        from tokenizers import Tokenizer
        tools["a"] = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_VOCABULARY))
        tools["a"].encode_special_tokens = True
        tools["b"] = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_VOCABULARY))
    if not text:
        return [], [], []
    a, b = tools["a"].encode(" " + text, add_special_tokens=False), tools["b"].encode(text)
    letters = token_alignment._byte_letters()
    parts = [bytes(map(letters.__getitem__, t)) for t in a.tokens]
    pieces = [bytes([int(p[3:5], 16)]) if tools["b"].is_byte(i) else p.replace("▁", " ").encode()
              for i, p in ((i, tools["b"].id_to_piece(i)) for i in b)]
    if not b"".join(parts) == b"".join(pieces) == (" " + text).encode():
        return [], [], []
    ends = [[*itertools.accumulate(map(len, p))] for p in (parts, pieces)]
    groups, i, j = [], 0, 0
    for end in sorted({*ends[0]} & {*ends[1]}):
        to_i, to_j = ends[0].index(end, i) + 1, ends[1].index(end, j) + 1
        groups.append((a.ids[i:to_i], b[j:to_j]))
        i, j = to_i, to_j
    return a.ids, b, groups


def test_alignment_matches_all_token_ends(spark, folder):
    rows = [(None if i == 3 else i, text, "x", 0) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    aligned = [(row[0], *_aligned(row[1], folder)) for row in rows]
    links = [[(x, y) for a, b in groups for x in a for y in b] for *_, groups in aligned]
    counts = collections.Counter(pair for found in links for pair in set(found))
    most = collections.defaultdict(int)
    for (x, _), count in counts.items():
        most[x] = max(most[x], count)
    written = [";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups) for *_, groups in aligned]
    wanted = [(key, len(a), len(b), len(groups), len(found), sum(counts[p] == most[p[0]] for p in found),
               sum(counts[p] for p in found), hashlib.sha256(text.encode()).hexdigest() if text else "")
              for (key, a, b, groups), found, text in zip(aligned, links, written, strict=True)]
    got = [tuple(r) for r in token_alignment.align_corpus(docs, folder).collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    groups = docs.select("doc_id", token_alignment.aligned_groups(F.col("text"), folder)).collect()
    assert sorted(map(tuple, groups), key=str) == sorted(((r[0], w) for r, w in zip(rows, written, strict=True)), key=str)


def test_windows_may_be_forgotten(folder, monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED_WINDOWS", 3)
    aligner = token_alignment.Aligner(folder)
    first = aligner.align(TEXTS).groups
    assert aligner.align(TEXTS).groups == first


def test_no_documents(spark, folder):
    assert token_alignment.align_corpus(spark.createDataFrame([], SCHEMA), folder).count() == 0

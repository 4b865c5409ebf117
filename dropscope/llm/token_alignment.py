"""Which tokens of two tokenizers cover the same text, and which ids go together.

Each text is encoded whole by a byte-level vocabulary (A) and a piece
vocabulary (B). Where tokens of both end just before a token that starts with
a space, the text is cut into windows of token ids. Most windows are words that
come again and again, so a window is aligned once and remembered by its ids.
Inside a window, every further byte at which tokens of both end closes a group;
all A and B tokens of a group are linked.

How many documents link a pair of ids is counted over the whole corpus.
Documents are handled in blocks. A block asks for the counts of its own
different pairs only, so the table of all pairs is never sent anywhere.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropscope.llm.tables import stored
from dropscope.llm.textbatch import chunks

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: How a byte-level vocabulary splits a text before it looks for tokens.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_PIECE = "▁"
#: Code points of a block, or one longer text.
BLOCK_CHARS = 1_000_000
#: Windows that a task remembers, some tens of MB; then it forgets all and starts anew.
REMEMBERED_WINDOWS = 150_000


class Tokenizers(NamedTuple):
    """Both tokenizers with the bytes of each of their ids."""

    encode_a: object
    encode_b: object
    bytes_a: list[bytes]
    bytes_b: list[bytes]
    sizes_a: np.ndarray
    sizes_b: np.ndarray


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.cache
def tokenizers(folder: str) -> Tokenizers:
    """Load both vocabularies from a folder, once in each process."""
    import sentencepiece
    import tiktoken
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    letters = _byte_letters()
    # An id is also the rank at which its token is merged.
    ranks = {bytes(map(letters.__getitem__, token)): i
             for token, i in content["model"]["vocab"].items() if token not in special}
    a = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_VOCABULARY))
    bytes_a = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        bytes_a[i] = token
    bytes_b = [bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace(SPACE_PIECE, " ").encode()
               for i, piece in enumerate(map(b.id_to_piece, range(b.vocab_size())))]
    return Tokenizers(a.encode_ordinary, functools.partial(b.encode, num_threads=1), bytes_a, bytes_b,
                      np.array([*map(len, bytes_a)]), np.array([*map(len, bytes_b)]))


class Aligned(NamedTuple):
    """What the texts of a block have in common between their two token lists."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]       # "a1,a2|b1;a3|b2,b3" for each text
    link_text: np.ndarray   # index of the text that holds the link
    link_pair: np.ndarray   # A id * 65536 + B id


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of several ranges, one range after the other, and where each begins among them."""
    begins = np.cumsum(sizes) - sizes
    return np.repeat(starts - begins, sizes) + np.arange(sizes.sum()), begins


class Aligner:
    """Aligns texts window by window and remembers the windows."""

    def __init__(self, folder: str) -> None:
        self._tools = tokenizers(folder)
        # An id as it is written within a list of A, at its end, within one of B, and at its end.
        self._names = [str(i) + mark for i in range(len(self._tools.bytes_a)) for mark in ",|,;"]
        self._forget()

    def _forget(self) -> None:
        self._known: dict[tuple[bytes, bytes], int] = {}
        self._written: list[str] = []
        self._sizes: list[int] = []
        self._pairs: list[bytes] = []

    def _learn(self, windows: dict[tuple[bytes, bytes], int], sides: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        """Align new windows, given with their number in the block.

        ``sides`` has for A and for B the ids of the block, where its windows
        start, and which tokens end where one of the other side does.
        """
        chosen = np.fromiter(windows.values(), np.int64, len(windows))
        ids, group, first, size, start = [], [], [], [], []
        for tokens, cuts, shared in sides:
            at, begins = _ranges(cuts[chosen], cuts[chosen + 1] - cuts[chosen])
            ends = np.flatnonzero(shared[at]) + 1
            ids.append(tokens[at].astype(np.int64))
            first.append(np.concatenate([[0], ends[:-1]]))
            size.append(np.diff(ends, prepend=0))
            group.append(np.repeat(np.arange(len(ends)), size[-1]))
            start.append(begins)
        # Each A token goes with all B tokens of its group.
        links, _ = _ranges(first[1][group[0]], size[1][group[0]])
        pairs = (np.repeat(ids[0], size[1][group[0]]) << 16 | ids[1][links]).astype(np.uint32).tobytes()
        per_token = np.concatenate([[0], np.cumsum(size[1][group[0]])])
        pair_at = (4 * per_token[np.append(start[0], len(ids[0]))]).tolist()
        # A group is written as its A tokens, then its B tokens.
        before = np.cumsum(size[0] + size[1]) - size[0] - size[1]
        names = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        for side in (0, 1):
            place = np.arange(len(ids[side])) - first[side][group[side]]
            last = place + 1 == size[side][group[side]]
            names[before[group[side]] + place + side * size[0][group[side]]] = ids[side] * 4 + 2 * side + last
        name_at = (np.append(start[0], len(ids[0])) + np.append(start[1], len(ids[1]))).tolist()
        names = [*map(self._names.__getitem__, names.tolist())]
        self._known.update(zip(windows, range(len(self._written), len(self._written) + len(windows)), strict=True))
        self._written += ["".join(names[i:j]) for i, j in zip(name_at[:-1], name_at[1:], strict=True)]
        self._pairs += [pairs[i:j] for i, j in zip(pair_at[:-1], pair_at[1:], strict=True)]
        group_at = np.append(group[0], len(size[0]))[np.append(start[0], len(ids[0]))]
        self._sizes += np.diff(group_at).tolist()

    def align(self, texts: list) -> Aligned:
        """Align some texts; those without tokens have no groups and no links.

        These are null and empty texts, and those that the tokens of A or B
        don't spell out again byte by byte.
        """
        tools = self._tools
        if len(self._known) > REMEMBERED_WINDOWS:
            self._forget()
        raw = [(" " + t).encode() if t else b"" for t in texts]
        a = [tools.encode_a(" " + t) if t else [] for t in texts]
        b = tools.encode_b([t or "" for t in texts])
        for i, text in enumerate(raw):
            if (b"".join(map(tools.bytes_a.__getitem__, a[i])) != text
                    or b"".join(map(tools.bytes_b.__getitem__, b[i])) != text):
                raw[i], a[i], b[i] = b"", [], []
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(texts)) for ids in (a, b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.uint16, n.sum()) for ids, n in ((a, n_a), (b, n_b)))
        codes = np.frombuffer(b"".join(raw) + b" ", np.uint8)
        ends_a, ends_b = np.cumsum(tools.sizes_a[a]), np.cumsum(tools.sizes_b[b])
        in_a, in_b = np.zeros((2, len(codes)), bool)
        in_a[ends_a], in_b[ends_b] = True, True
        # Tokens of both end here and the next ones start with a space, as every text does.
        anchor = in_a & in_b & (codes == 32)
        cuts_a, cuts_b = (np.concatenate([[0], np.flatnonzero(anchor[ends]) + 1]) for ends in (ends_a, ends_b))
        slices = []
        for ids, cuts in ((a.tobytes(), (2 * cuts_a).tolist()), (b.tobytes(), (2 * cuts_b).tolist())):
            slices.append([ids[i:j] for i, j in zip(cuts[:-1], cuts[1:], strict=True)])
        windows = list(zip(*slices, strict=True))
        new = {window: i for i, window in enumerate(windows) if window not in self._known}
        if new:
            self._learn(new, [(a, cuts_a, in_b[ends_a]), (b, cuts_b, in_a[ends_b])])
        number = [*map(self._known.__getitem__, windows)]
        written = [*map(self._written.__getitem__, number)]
        text_ends = np.cumsum([*map(len, raw)])
        # Windows of text i are those between bounds i and i + 1.
        bounds = np.concatenate([[0], np.searchsorted(np.flatnonzero(anchor), text_ends, "right")]).astype(np.int64)
        number = np.array(number, np.int64)
        used, place = np.unique(number, return_inverse=True)
        pairs = [self._pairs[i] for i in used]
        counts = np.array([len(p) // 4 for p in pairs], np.int64)
        size = counts[place]
        at, _ = _ranges((np.cumsum(counts) - counts)[place], size)
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        groups = np.array([self._sizes[i] for i in used], np.int64)[place]
        return Aligned(n_a, n_b, np.bincount(text, groups, len(texts)).astype(np.int64),
                       ["".join(written[i:j])[:-1] for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)],
                       np.repeat(text, size), np.frombuffer(b"".join(pairs), np.uint32)[at])


def aligned_groups(text: Column, folder: str) -> Column:
    """The groups of a text as ``a1,a2|b1;a3|b2,b3`` with the ids of A and B; empty without tokens."""
    @F.pandas_udf("string")
    def written(texts: pd.Series) -> pd.Series:
        texts, aligner = texts.tolist(), Aligner(folder)
        return pd.Series([g for part in chunks(texts, BLOCK_CHARS) for g in aligner.align(texts[part]).groups], dtype=object)

    return written.asNondeterministic()(text)


def _packed(values: np.ndarray) -> bytes:
    """32-bit values with their lowest bytes first, then the next ones; small values then compress well."""
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpacked(held: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(held, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


_TEXT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, places binary, times binary"


def _blocks(documents: DataFrame, folder: str) -> DataFrame:
    """A row per document with its links as places among the different pairs of its block.

    The first row of a block also has these pairs and how many documents of the block hold each.
    """
    schema = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                        ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
                        ("places", pa.binary()), ("times", pa.binary()),
                        ("pairs", pa.list_(pa.int64())), ("documents", pa.list_(pa.int64()))])

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(folder), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in chunks(texts, BLOCK_CHARS):
                found = aligner.align(texts[part])
                n = len(found.n_a)
                links, times = np.unique(found.link_text.astype(np.uint64) << np.uint64(32) | found.link_pair,
                                         return_counts=True)
                pairs, place, held = np.unique(links & np.uint64(0xFFFFFFFF), return_inverse=True, return_counts=True)
                cuts = np.searchsorted(links, np.arange(n + 1, dtype=np.uint64) << np.uint64(32))
                spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, block)), batch.column("doc_id")[part], pa.array(found.n_a), pa.array(found.n_b),
                    pa.array(found.n_groups), pa.array(np.bincount(found.link_text, minlength=n)),
                    pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.groups], pa.string()),
                    # A document's pairs ascend, so the steps between them are small.
                    pa.array([_packed(np.diff(place[i:j], prepend=0)) for i, j in spans], pa.binary()),
                    pa.array([_packed(times[i:j]) for i, j in spans], pa.binary()),
                    pa.array([pairs.astype(np.int64), *[None] * (n - 1)], pa.list_(pa.int64())),
                    pa.array([held, *[None] * (n - 1)], pa.list_(pa.int64()))], schema=schema)
                block += 1

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        aligned, f"block long, {_TEXT}, pairs array<long>, documents array<long>")


def pair_counts(blocks: DataFrame) -> DataFrame:
    """pair, count and best: documents that link the pair, and whether no pair of its A id has more."""
    counts = (blocks.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "documents")).alias("p"))
              .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.documents").alias("count")))
    counts = stored(counts.withColumn("a", F.shiftright("pair", 16)), "alignment-counts")
    return counts.join(counts.groupBy("a").agg(F.max("count").alias("most")), "a").select(
        "pair", "count", (F.col("count") == F.col("most")).alias("best"))


def align_corpus(documents: DataFrame, folder: str) -> DataFrame:
    """One row per document on the alignment of its tokens by both vocabularies in ``folder``.

    doc_id; n_a and n_b tokens; n_groups; n_links, pairs of tokens that share a
    group; n_best, links whose pair of ids no other pair of the same A id beats
    in the number of documents that link it; count_sum, that number over all
    links; groups_sha256, the digest of what ``aligned_groups`` returns. Null
    and empty texts, and those that tokens don't spell out again, have zeros
    and an empty digest. Every row counts as a document, repeated ones too.
    """
    blocks = stored(_blocks(documents, folder), "alignment-blocks", compression="zstd")
    wanted = blocks.where("pairs is not null").select("block", F.posexplode("pairs").alias("at", "pair"))
    # Per block as many values as it has different pairs: the count, doubled, and one more if it is the best.
    value = F.col("count") * 2 + F.col("best").cast("long")
    values = (wanted.join(pair_counts(blocks), "pair").groupBy("block")
              .agg(F.array_sort(F.collect_list(F.struct("at", value.alias("value")))).alias("v"))
              .select("block", F.col("v.value").alias("values")))
    columns = [part.split() for part in _TEXT.split(", ")]
    rows = (values.select("block", *[F.lit(None).cast(kind).alias(name) for name, kind in columns], "values")
            .unionAll(blocks.select("block", *[name for name, _ in columns], F.lit(None).cast("array<long>"))))

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.zeros(0, np.int64)
        for batch in batches:
            heads = batch.column("values").is_valid().to_numpy(zero_copy_only=False)
            best, total = np.zeros(len(heads), np.int64), np.zeros(len(heads), np.int64)
            places, times = batch.column("places"), batch.column("times")
            for i, head in enumerate(heads):
                if head:
                    values = batch.column("values")[i].values.to_numpy()
                elif len(held := places[i].as_py()):
                    found, often = values[np.cumsum(_unpacked(held))], _unpacked(times[i].as_py())
                    best[i], total[i] = (found & 1) @ often, (found >> 1) @ often
            out = [batch.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
            out = pa.RecordBatch.from_arrays([*out, pa.array(best), pa.array(total), batch.column("groups_sha256")],
                                             ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                              "groups_sha256"])
            yield out.filter(pa.array(~heads))

    return (rows.repartition("block").sortWithinPartitions("block", F.col("values").isNull())
            .mapInArrow(summed, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                "count_sum long, groups_sha256 string"))

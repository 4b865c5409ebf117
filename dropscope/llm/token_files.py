"""Token-id files: texts as Parquet list columns that can be read selectively.

Each row holds doc_id, its place (``bucket``, ``offset``), ``n_tokens`` and the
``ids``. Files follow ascending doc_id. Token ids are dictionary encoded, the
numbers beside them are delta encoded, row groups have a set size, and page
indexes let a reader skip pages, so counts or single documents are read
without the other ids.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END_ID = 1
VOCABULARY = "word_bpe_49k.json"
#: Bytes of a row group and rows of a page in the files.
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 500
#: Words that a worker remembers, some tens of MB; then it forgets those learned last.
REMEMBERED_WORDS = 700_000

_LATIN = re.compile("[^\x00-įı-ɏ]")
_LETTERS = "[a-zß-öø-ÿ]+"
_LETTERS_ONLY = re.compile(_LETTERS)
_LETTERS_THEN_MARKS = re.compile(f"({_LETTERS})([.,;:!?&$%*#|]+)")
_SEPARATOR = "<|endoftext|>"


class WordEncoder:
    """Encodes texts word by word; the tokenizer sees each new word once.

    The vocabulary's pattern drops white space and never joins words across
    it, so the ids of a text are those of its words, one after the other.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._separator = self._tokenizer.token_to_id(_SEPARATOR)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._known: dict[str, bytes] = {"": b""}

    def _keep(self, words: list[str], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        starts = np.concatenate([[0], ends[:-1] + gap])
        for word, start, end in zip(words, starts, ends, strict=True):
            self._known[word] = ids[start:end].tobytes()

    def _learn(self, words: set[str]) -> None:
        whole, parts = set(), {}
        for word in words:
            both = _LETTERS_THEN_MARKS.fullmatch(word)
            if both:
                parts[word] = both.groups()
                whole.update(w for w in both.groups() if w not in self._known)
            else:
                whole.add(word)
        letters = sorted(filter(_LETTERS_ONLY.fullmatch, whole))
        other = sorted(whole.difference(letters))
        encode = self._tokenizer.encode_batch_fast
        if letters:
            # Such a word ends with the one token that marks a word's end.
            lines = [" ".join(letters[at:at + 50]) for at in range(0, len(letters), 50)]
            ids = np.array([i for found in encode(lines, add_special_tokens=False) for i in found.ids], np.int32)
            self._keep(letters, ids, np.flatnonzero(self._ends_word[ids]) + 1, 0)
        plain = [w for w in other if "<|" not in w]
        for at in range(0, len(plain), 2000):
            some = plain[at:at + 2000]
            ids = np.array(encode([_SEPARATOR.join(some)], add_special_tokens=False)[0].ids, np.int32)
            self._keep(some, ids, np.append(np.flatnonzero(ids == self._separator), len(ids)), 1)
        odd = [w for w in other if "<|" in w]
        for word, found in zip(odd, encode(odd, add_special_tokens=False), strict=True):
            self._known[word] = np.array(found.ids, np.int32).tobytes()
        for word, (first, marks) in parts.items():
            self._known[word] = self._known[first] + self._known[marks]

    def encode(self, texts: list) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers, with the end id."""
        if len(self._known) > REMEMBERED_WORDS:
            # Frequent words are met early, so the first half is the one to keep.
            self._known = dict(itertools.islice(self._known.items(), REMEMBERED_WORDS // 2))
        found, known = [], self._known.get
        split: list[list[str]] = []
        for text in texts:
            text = text or ""
            if not _LATIN.search(text):
                text = text.lower()  # as the tokenizer does; fewer words to learn
            words = text.replace("\n", " ").split(" ")
            found.append([*map(known, words)])
            split.append(words)
        gaps = [i for i, ids in enumerate(found) if None in ids]
        self._learn({word for i in gaps for word, ids in zip(split[i], found[i], strict=True) if ids is None})
        for i in gaps:
            found[i] = map(self._known.__getitem__, split[i])
        end = END_ID.to_bytes(4, "little")
        return [b"".join(ids) + end for ids in found]


@functools.cache
def encoder_for(tokenizer_file: str) -> WordEncoder:
    """The encoder of this process; later tasks find the words it has learned."""
    return WordEncoder(tokenizer_file)


def tokenizer_path(name: str = VOCABULARY) -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode every text and write the files to ``path``, a new folder.

    Rows are dealt by ranges of doc_id and sorted within each, so file order is
    doc_id order; rows with one doc_id follow the order of their texts, and a
    null doc_id comes first. A null text counts as empty: it has the end id only.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, offset, bucket = encoder_for(tokenizer_file), 0, TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = encoder.encode(part.column("text").to_pylist())
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                before = offset + np.cumsum(sizes) - sizes
                offset += int(sizes.sum())
                bounds = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.full(len(ids), bucket, np.int32)), pa.array(before),
                     pa.array(sizes), pa.ListArray.from_arrays(bounds, pa.array(np.frombuffer(b"".join(ids), np.int32)))],
                    ["doc_id", "bucket", "offset", "n_tokens", "ids"])

    (documents.select("doc_id", "text").repartitionByRange(F.col("doc_id"))
     .sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, "doc_id long, bucket int, offset long, n_tokens long, ids array<int>")
     .write.options(**{
         "parquet.block.size": str(ROW_GROUP_BYTES), "parquet.page.row.count.limit": str(PAGE_ROWS),
         "parquet.writer.version": "v2", "parquet.enable.dictionary": "false",
         "parquet.enable.dictionary#ids.list.element": "true"}).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the files with ``start``, the number of ids of all rows before them."""
    files = spark.read.parquet(path)
    # One row per bucket; only the two number columns are read for it.
    sizes = files.groupBy("bucket").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("bucket_start"))
    return (files.join(F.broadcast(starts), "bucket")
            .withColumn("start", F.col("bucket_start") + F.col("offset")).drop("bucket", "bucket_start", "offset"))


def checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as little-endian 32-bit integers."""
    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values = np.ascontiguousarray(ids.values.to_numpy(), "<i4")
            bounds = ids.offsets.to_numpy()
            crc = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(bounds).astype(np.int64)),
                 pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "ids").mapInArrow(
        summed, "doc_id long, start long, n_tokens long, ids_crc32 long")

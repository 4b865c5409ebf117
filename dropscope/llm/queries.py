"""Queries over the text tables: each applies one operator to a whole table.

Every function takes (spark, folder), where folder holds ``documents``,
``labels``, ``benchmark`` and ``embeddings`` as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropscope.llm import (decontamination, line_dedup, mixing, quality, repeated_passages,
                           secrets, similarity_join, token_alignment, token_files, toxicity, vector_search)
from dropscope.llm.tables import read
from dropscope.session import run_dir

#: Scores from here on count as label 1.
DECISION = 0.3


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of each document and the number of documents it is linked to."""
    return similarity_join.near_duplicates(read(spark, folder, "documents"))


def _decided(documents: DataFrame, score, parts: int, held_out: int) -> DataFrame:
    rest = F.crc32(F.col("doc_id").cast("string")) % parts
    return (documents.select("doc_id", F.coalesce(rest == held_out, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= DECISION).cast("int")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, and whether its label was kept from training."""
    documents = read(spark, folder, "documents")
    model = toxicity.train(documents, read(spark, folder, "labels"), parts=4, held_out=2)
    return _decided(documents, toxicity.score(F.col("text"), model), 4, 2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a test item, with the item and how much of it they hold."""
    return decontamination.leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    taken = mixing.copies(read(spark, folder, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("row")).drop("row")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth one."""
    return vector_search.nearest(read(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)


def unrepeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once all repeated passages are gone."""
    kept = repeated_passages.without_repeats(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that repeat an earlier one."""
    return line_dedup.without_repeated_lines(read(spark, folder, "documents"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files and describe each document from them."""
    path = run_dir(spark, "llm", "token-files")
    token_files.write_token_files(read(spark, folder, "documents"), path, token_files.tokenizer_path())
    return token_files.checksums(token_files.read_token_files(spark, path))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, and whether its label was kept from training."""
    documents = read(spark, folder, "documents")
    model = quality.train(documents, read(spark, folder, "labels"), parts=5, held_out=0)
    return _decided(documents, quality.score(F.col("text"), model), 5, 0)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts and digest of the fixed patterns, and all spans."""
    model = secrets.train(secrets.labelled_findings(spark))
    found = secrets.secrets(F.col("text"), model)
    return read(spark, folder, "documents").select("doc_id", found.alias("found")).select("doc_id", "found.*")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies match in each document, and how usual their links are."""
    return token_alignment.align_corpus(read(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])

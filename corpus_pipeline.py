"""From raw documents to token files: filter, de-duplicate, decontaminate, mix, encode.

Every stage takes (spark, docs, folder) and returns a table; all but the last
return the columns of ``documents``. ``run`` writes each stage's result to the
shared work folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropscope.llm import decontamination, mixing, quality, similarity_join, token_files
from dropscope.llm.queries import DECISION
from dropscope.llm.tables import read, stored
from dropscope.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train(docs, read(spark, folder, "labels"))
    return docs.where(quality.score(F.col("text"), model) >= DECISION)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similarity_join.one_of_each(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no test item."""
    return decontamination.without_leaks(docs, read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the documents; returns what the files hold: doc_id, start, n_tokens, ids."""
    path = run_dir(spark, "llm", "token-files")
    token_files.write_token_files(docs, path, token_files.tokenizer_path())
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unleaked),
    ("source mix", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, from the table ``documents``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline-" + name.replace(" ", "-"))
    return docs

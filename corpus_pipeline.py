"""Preparing a text corpus for training, from raw documents to token ids.

Each stage works on all documents that the stage before it kept. Between stages the
documents are written to the session's checkpoint folder and read again, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfuse.llm import bpe, jaccard, mixing, quality, suffixes
from shopfuse.session import cut_lineage, table_path


def drop_poor(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages that occur earlier in the corpus."""
    cut = suffixes.without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in cut.columns else cut


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix takes them, sources weighing 3, 1, 2 in turn."""
    return mixing.mix(docs, [3, 1, 2])


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode(docs.select("doc_id", "source", "text"))


STAGES = [
    ("quality rules", drop_poor),
    ("near duplicates", drop_copies),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, tables))
    return STAGES[-1][1](spark, docs, tables)

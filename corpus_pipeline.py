"""Turns raw documents into sharded training data, one stored stage after another.

Toxic documents go first, then near copies and documents that hold benchmark
items. What is left is mixed to target weights per source and dealt into shards.
Every stage reads the table that the stage before it wrote in the shared work
folder, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billweave.llm.decontamination import clean_documents
from billweave.llm.jobs import table
from billweave.llm.mixing import mixed_documents
from billweave.llm.ngram_join import distinct_documents
from billweave.llm.sharding import sharded_documents
from billweave.llm.storage import store
from billweave.llm.toxicity import civil_documents

# Near copies share this much, in hundredths, of their runs of this many words.
COPY_RUN_WORDS = 5
COPY_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return civil_documents(spark, docs, table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return distinct_documents(spark, docs, COPY_RUN_WORDS, COPY_PERCENT)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return clean_documents(spark, docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(spark, docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return sharded_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables; returns the last one's table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(spark, stage(spark, docs, sf_dir), f"stage-{name}")
    return docs

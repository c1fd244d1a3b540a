"""Ready-to-run jobs over a folder of text tables.

Each takes a Spark session and the folder that holds `documents`, `embeddings`,
`pages`, `benchmark`, `labels` and `conversations`, one Parquet table each, and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billweave.llm import (
    ball_tree,
    decontamination,
    golay_simhash,
    html_text,
    licenses,
    mixing,
    ngram_join,
    periodic_runs,
    repeats,
    reply_trees,
    sharding,
    toxicity,
    whitening,
)

# One embedding in this many is a query.
QUERY_EVERY = 50


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they hold."""
    return decontamination.contaminated_documents(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that stand elsewhere too.

    `text` shows half characters at a cut as U+FFFD; `kept_sha256` is taken from the exact bytes.
    """
    remaining = repeats.remaining_texts(spark, table(spark, folder, "documents"))
    text = F.expr("make_valid_utf8(CAST(kept AS STRING))")
    return remaining.withColumns({"kept_sha256": F.sha2("kept", 256), "text": text}).drop("kept")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license line in the documents."""
    return licenses.license_lines(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_pages(table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its place there."""
    return sharding.sharded_places(spark, table(spark, folder, "documents"))


def conversation_digests(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Formats turn rows as chats and returns what a trainer reads back from them."""
    messages = reply_trees.messages_from_turns(spark, conversations)
    return reply_trees.read_back(reply_trees.format_conversations(spark, messages, branches=None))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    return ball_tree.top_inner_products(spark, table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_scores(spark, table(spark, folder, "documents"), table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with target weights per source takes."""
    return mixing.mixed_sizes(spark, table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-equal documents that every document belongs to."""
    return ngram_join.similar_documents(spark, table(spark, folder, "documents"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of close fingerprints that it belongs to."""
    return golay_simhash.fingerprint_components(spark, table(spark, folder, "documents"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the one repeated most often, and digests of all runs
    and of the text without them."""
    exponent = F.expr("array_max(transform(runs, r -> struct(r.length / r.period AS exponent, -r.start AS start, -r.period AS period, r.length AS length)))")
    lines = F.expr("concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')))")
    top = periodic_runs.without_runs(documents).withColumn("top", exponent)
    return top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's leading whitened components."""
    return whitening.whitened_components(spark, table(spark, folder, "embeddings"), scale=64, offset=1_000_000)

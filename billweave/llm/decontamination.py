"""Finds benchmark items inside documents: MinHash containment search, then exact containment.

A text is compared by its runs of five words, lower-cased and without
punctuation. An item counts as contained when at least `CONTAINMENT` of its
distinct runs occur in a document, however long the document is.

Items are partitioned by size. Each size class has its own MinHash sketch
length: the smallest run hashes of an item, one more than a contained item may
miss. So every document that contains an item holds a run of its sketch, and
the search misses nothing; documents without one are never looked at again.
The rest are verified by counting the item's runs they hold.

Only built-in column functions run here. Item tables are broadcast up to a
checked number of rows; beyond it the same joins shuffle.

Defined results for odd rows: null and short texts contain nothing, an item of
fewer than five words has no runs and is never found, equal rows are reported
once, and an empty table on either side gives no matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billweave.llm.storage import store
from billweave.session import join_small

RUN_WORDS = 5
CONTAINMENT = 0.8


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def word_runs(texts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per run of RUN_WORDS words of `text`, as a hash, with the columns in `keys`."""
    words = F.split(F.lower(F.col("text")), r"[^\p{L}\p{M}\p{N}]+")
    split = texts.select(*keys, F.filter(words, lambda w: w != "").alias("_words")).where(F.size("_words") >= RUN_WORDS)
    starts = F.explode(F.sequence(F.lit(0), F.size("_words") - RUN_WORDS))
    runs = split.select(*keys, "_words", starts.alias("_at"))
    return runs.select(*keys, F.xxhash64(*[F.col("_words")[F.col("_at") + k] for k in range(RUN_WORDS)]).alias("run"))


def item_runs(items: DataFrame) -> DataFrame:
    """Distinct runs per item: item_id, run, item_runs (how many), sketched (in the item's sketch)."""
    distinct = word_runs(items.select("item_id", "text"), ["item_id"]).distinct()
    per_item = Window.partitionBy("item_id")
    counted = distinct.select(
        "item_id",
        "run",
        F.count("*").over(per_item).alias("item_runs"),
        F.row_number().over(per_item.orderBy("run")).alias("_place"),
    )
    largest_of_class = F.pow(F.lit(2.0), F.floor(F.log2("item_runs")) + 1) - 1
    sketch_length = F.floor(largest_of_class * F.lit(1 - CONTAINMENT) + 1e-9) + 1
    return counted.select("item_id", "run", "item_runs", (F.col("_place") <= sketch_length).alias("sketched"))


def contaminated_documents(spark: SparkSession, documents: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and an item it contains.

    `documents` has doc_id and text, `items` item_id and text. Returns doc_id,
    item_id, shared_runs, item_runs, containment and the key of the document row.
    """
    runs = store(spark, item_runs(items), "item-runs")
    texts = documents.select("doc_id", "text")
    sketches = runs.where("sketched").select("run").distinct()
    found = join_small(word_runs(texts.withColumn("row_key", row_key()), ["row_key"]), sketches, "run", "left_semi")
    candidates = store(spark, found.select("row_key").distinct(), "contamination-candidates")

    again = join_small(texts.withColumn("row_key", row_key()), candidates, "row_key", "left_semi")
    shared = join_small(word_runs(again, ["row_key", "doc_id"]), runs.drop("sketched"), "run", "inner")
    counted = shared.groupBy("row_key", "doc_id", "item_id", "item_runs").agg(F.countDistinct("run").alias("shared_runs"))
    return counted.select(
        "doc_id",
        "item_id",
        "shared_runs",
        "item_runs",
        (F.col("shared_runs") / F.col("item_runs")).alias("containment"),
        "row_key",
    ).where(F.col("containment") >= CONTAINMENT)


def clean_documents(spark: SparkSession, documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no item, with their own columns."""
    bad = store(spark, contaminated_documents(spark, documents, items).select("row_key").distinct(), "contaminated")
    rows = documents.select(F.struct("*").alias("document"), row_key().alias("row_key"))
    return join_small(rows, bad, "row_key", "left_anti").select("document.*")

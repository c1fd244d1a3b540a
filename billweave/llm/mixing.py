"""Mixes sources to target weights by hash thresholds, without sorting documents.

Every source gets a share of all words by its weight, but never more than
`max_repeats` times its own words; what a full source cannot take is shared
again by weight among the others. A source whose target exceeds its size is
repeated: every document is taken `target // size` times, and the rest of the
target is met by taking some documents once more. Which ones is decided by a
hash of the document against the source's threshold, so a larger budget keeps
every document of a smaller one, and reruns agree.

The threshold is found from word sums per source and hash bucket. Only the
bucket in which the budget runs out is divided again, into finer buckets, so no
step sorts or gathers documents: each pass is one partial aggregation with at
most `BUCKETS` rows per source and task.

Defined results for odd rows: a null text or one without words has size 0 and
is taken as often as its hash says (it adds no words); a null source is a source
of its own, last in order; rows equal in id and text share one decision. An
empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billweave.llm.storage import store
from billweave.session import join_small

WHITE_SPACE = " \t\n\x0b\x0c\r"
BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS
# Each level divides the boundary bucket of the level before; 3 levels tell 2**36 hashes apart.
LEVELS = 3
SOURCE_WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than ASCII white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def document_hash(doc_id: Column, text: Column) -> Column:
    return F.xxhash64(doc_id, text)


def hash_prefix(hashed: Column, level: int) -> Column:
    """The leading bits of a hash that name its bucket at a level (1 is the coarsest)."""
    return F.shiftrightunsigned(hashed, 64 - BUCKET_BITS * level)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Targets per source from (source, source_size); one row per source, also in the result.

    With sources in order of how soon they are full, the common level of
    words per weight is the one at the first source that is not full. A source
    takes its weight times that level, or all it may give.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn(
        "weight", F.element_at(cycle, ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("most", F.lit(max_repeats) * F.col("source_size"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    since = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    levels = weighed.select(
        "*",
        F.row_number().over(filling).alias("place"),
        (
            (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("most").over(before), F.lit(0)))
            / F.sum("weight").over(since)
        ).alias("level"),
    )
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("place", "level"))
    return levels.select(
        "source",
        "source_size",
        F.least(F.col("most").cast("double"), F.col("weight") * F.min(open_level).over(all_rows)["level"]).alias("target"),
    )


def boundary(histogram: DataFrame) -> DataFrame:
    """Per source, the bucket in which its budget runs out, and the budget left at its start.

    `histogram` has (source, budget, prefix, words). The last bucket stands in
    for a budget that covers everything.
    """
    running = Window.partitionBy("source").orderBy("prefix").rowsBetween(Window.unboundedPreceding, -1)
    summed = histogram.withColumn("left", F.col("budget") - F.coalesce(F.sum("words").over(running), F.lit(0)))
    return (
        summed.where("left >= 0")
        .groupBy("source")
        .agg(F.max(F.struct("prefix", "left", "words")).alias("at"))
        .select("source", F.col("at.prefix").alias("edge"), F.col("at.left").alias("budget"), F.col("at.words").alias("edge_words"))
    )


def mix_plan(
    spark: SparkSession,
    documents: DataFrame,
    weights: tuple[int, ...] = SOURCE_WEIGHTS,
    max_repeats: int = 3,
) -> DataFrame:
    """How to mix `documents` (doc_id, text, source): one row per source.

    Returns source, source_size, target, copies (of every document) and
    threshold: documents whose finest hash prefix is below it are taken once more.
    """
    sized = store(
        spark,
        documents.select("source", document_hash(F.col("doc_id"), F.col("text")).alias("hashed"), word_count(F.col("text")).alias("size")),
        "mix-sizes",
    )
    coarse = store(
        spark, sized.groupBy("source", hash_prefix(F.col("hashed"), 1).alias("prefix")).agg(F.sum("size").alias("words")), "mix-buckets"
    )
    totals = coarse.groupBy("source").agg(F.sum("words").alias("source_size"))
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = store(spark, source_targets(totals, weights, max_repeats).withColumn("copies", copies), "mix-targets")
    budgets = targets.select("source", (F.col("target") - F.col("copies") * F.col("source_size")).alias("budget"))

    edges = boundary(null_safe_join(coarse, budgets))
    for level in range(2, LEVELS + 1):
        inside = null_safe_join(sized, edges).where(hash_prefix(F.col("hashed"), level - 1) == F.col("edge"))
        finer = inside.groupBy("source", "budget", hash_prefix(F.col("hashed"), level).alias("prefix")).agg(F.sum("size").alias("words"))
        edges = store(spark, boundary(finer), f"mix-edges-{level}")
    # The last bucket holds about one document; it is taken if that brings the source nearer to its target.
    nearer = F.col("budget") * 2 >= F.col("edge_words")
    thresholds = edges.select("source", (F.col("edge") + nearer.cast("int")).alias("threshold"))
    return null_safe_join(targets, thresholds, how="left")


def null_safe_join(left: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join a table with one that has a row per source, null being a source too."""
    renamed = per_source.withColumnRenamed("source", "_matched_source")
    on = left["source"].eqNullSafe(renamed["_matched_source"])
    return join_small(left, renamed, on, how).drop("_matched_source")


def copies_taken(hashed: Column) -> Column:
    """How often a document is taken, from its hash and its source's row of the plan."""
    once_more = hash_prefix(hashed, LEVELS) < F.col("threshold")
    return F.col("copies") + F.coalesce(once_more, F.lit(False)).cast("int")


def mixed_sizes(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source_size, target of its source, and words taken with repeats."""
    rows = documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), document_hash(F.col("doc_id"), F.col("text")).alias("hashed")
    )
    planned = null_safe_join(rows, mix_plan(spark, documents))
    return planned.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies_taken(F.col("hashed"))).alias("taken"), "source"
    )


def mixed_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns."""
    rows = documents.select(
        F.struct("*").alias("document"), "source", document_hash(F.col("doc_id"), F.col("text")).alias("hashed")
    )
    planned = null_safe_join(rows, mix_plan(spark, documents)).withColumn("times", copies_taken(F.col("hashed")))
    repeated = planned.where("times > 0").select("document", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return repeated.select("document.*")

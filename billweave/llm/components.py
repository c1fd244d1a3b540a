"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billweave.llm.storage import store


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The component of every node in `links` (a, b): node and root, the smallest node reachable.

    Every round lets each node take the smallest label among its neighbours and
    then the label that this node has itself, which halves long chains; links
    inside one component are dropped from the next round.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = store(spark, both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "labels")
    open_links = links.select("a", "b")
    while True:
        labels = store(spark, follow(labels), "labels")
        relabelled = relabel(open_links, labels)
        open_links = store(spark, relabelled.where("a <> b").distinct(), "open-links")
        if open_links.isEmpty():
            return settle(spark, labels)
        # Links now join labels; the larger label of each takes the smallest one it is linked with.
        both = open_links.unionAll(open_links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = both.groupBy("a").agg(F.min("b").alias("to")).where("to < a")
        moved = labels.join(moves, labels["root"] == moves["a"], "left")
        labels = store(spark, moved.select("node", F.coalesce("to", "root").alias("root")), "labels")


def follow(labels: DataFrame) -> DataFrame:
    """Replace each label by the label of the node it names."""
    next_label = labels.select(F.col("node").alias("at"), F.col("root").alias("next"))
    joined = labels.join(next_label, labels["root"] == next_label["at"], "left")
    return joined.select("node", F.coalesce("next", "root").alias("root"))


def relabel(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Links between the labels of their nodes."""
    for end in ("a", "b"):
        own = labels.select(F.col("node").alias(end), F.col("root").alias("_root"))
        links = links.join(own, end).drop(end).withColumnRenamed("_root", end)
    return links.select("a", "b")


def settle(spark: SparkSession, labels: DataFrame) -> DataFrame:
    """Follow labels until every node has a label that names itself."""
    while True:
        followed = store(spark, follow(labels).select("node", "root"), "labels")
        if followed.exceptAll(labels).isEmpty():
            return followed
        labels = followed

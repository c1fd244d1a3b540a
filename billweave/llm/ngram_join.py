"""Links near-equal texts: a Jaccard join over word runs with adaptive multi-match prefixes.

Two texts link when their sets of word runs have a Jaccard similarity of at
least the threshold. With the runs of every set in one common order, rarest
first, two such sets share at least m runs among their first
n - ceil(threshold * n) + m. So a set is indexed by a short prefix only, and a
pair is verified only if it shares m runs there.

The join goes in steps that each leave less to do:

1. Texts with equal sets form one class, however many there are.
2. A screen with prefixes in hash order drops every class that can't have a
   partner: too few of its prefix runs occur in any other prefix.
3. The rest get prefixes with the rarest runs first. Each set picks the length
   of its prefix by estimated cost: a longer prefix reads more postings but asks
   for correspondingly more shared runs, which leaves fewer pairs to verify.
4. Groups of near copies are linked through their most central member first.
   Then only pairs between different components are enumerated. Links inside a
   component change nothing, so no group is expanded into all of its pairs.

Verification is exact. Defined results for odd rows: a null text or one without
words has an empty set and links with nothing; a text with fewer words than a
run has its whole word sequence as its only run; repeated rows are one class;
a component's id is its smallest non-null doc_id; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billweave.llm.components import connected_components
from billweave.llm.storage import store
from billweave.llm.words import mix, shingle_sets
from billweave.session import join_small

RUN_WORDS = 3
# Smallest similarity that links, in hundredths.
LEAST_PERCENT = 90
# The screen asks for one shared run in this many.
SCREEN_SHARE = 10
# Longest extension of a prefix, and the cost of verifying a candidate pair in postings read.
MOST_MATCHES = 16
CANDIDATE_COST = 50
CENTRE_ROUNDS = 2


def least_shared(n, percent: int):
    """Runs that a set of n shares at least with any partner: ceil(percent * n / 100)."""
    return (percent * n + 99) // 100


def screen_matches(n):
    return np.maximum(1, n // SCREEN_SHARE)


def describe_sets(documents: DataFrame, run_words: int, percent: int) -> DataFrame:
    """Per document: row_key, doc_id, n_shingles, set_key (equal for equal sets), and the screen's prefix."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, prefixes = [], [], []
            for runs in shingle_sets(batch.column("text"), run_words):
                n = len(runs)
                sizes.append(n)
                second = mix(runs + np.uint64(1)).sum(dtype=np.uint64)
                keys.append(runs.sum(dtype=np.uint64).tobytes() + second.tobytes() + n.to_bytes(4, "little"))
                # In order of the hash; 32 other bits of it tell the runs apart well enough to screen.
                prefix = runs[: n - least_shared(n, percent) + int(screen_matches(n))] if n else runs
                prefixes.append(prefix.astype(np.uint32).view(np.int32))
            ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            values = np.concatenate([np.zeros(0, np.int32), *prefixes])
            yield pa.record_batch(
                {
                    "row_key": batch.column("row_key"),
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_key": pa.array(keys, pa.binary()),
                    "prefix": pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                }
            )

    return keyed(documents).mapInArrow(
        describe, "row_key long, doc_id long, n_shingles long, set_key binary, prefix array<int>"
    )


def keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long"), "text")


def screen(classes: DataFrame, percent: int) -> DataFrame:
    """Row keys of the classes that may have a partner."""
    runs = classes.select("row_key", "n_shingles", F.explode("prefix").alias("run"))
    repeated = runs.groupBy("run").count().where("count > 1").select("run")
    smallest_partner = F.ceil(F.col("n_shingles") * percent / 100)
    enough = F.greatest(F.lit(1), F.floor(smallest_partner / SCREEN_SHARE))
    shared = runs.join(repeated, "run", "left_semi").groupBy("row_key", "n_shingles").count()
    return shared.where(F.col("count") >= enough).select("row_key")


def full_sets(documents: DataFrame, chosen: DataFrame, run_words: int) -> DataFrame:
    """row_key and all runs of the chosen documents."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), run_words)]
            yield pa.record_batch({"row_key": batch.column("row_key"), "runs": pa.array(sets, pa.list_(pa.int64()))})

    texts = join_small(keyed(documents).drop("doc_id"), chosen, "row_key", "left_semi")
    return texts.mapInArrow(runs, "row_key long, runs array<long>").dropDuplicates(["row_key"])


def order_runs(sets: DataFrame) -> DataFrame:
    """Per set: n, and its runs that other sets have too, rarest first, with how many sets have them."""
    runs = sets.select("row_key", F.size("runs").alias("n"), F.explode("runs").alias("run"))
    frequent = runs.groupBy("run").agg(F.count("*").alias("frequency")).where("frequency > 1")
    shared = runs.join(frequent, "run").groupBy("row_key", "n")
    return shared.agg(F.sort_array(F.collect_list(F.struct("frequency", "run"))).alias("shared")).select(
        "row_key", "n", F.col("shared.run").alias("runs"), F.col("shared.frequency").alias("frequencies")
    )


def choose_prefixes(ordered: DataFrame, percent: int) -> DataFrame:
    """The postings of each set: run, row_key, n, alone, matches and place.

    alone is how many runs no other set has; they come first in every prefix.
    matches is how many shared runs to ask for, place where the run stands in the order.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for key, n, runs, frequencies in zip(*(batch.column(c) for c in ("row_key", "n", "runs", "frequencies"))):
                n, runs, frequencies = n.as_py(), runs.values.to_numpy(), frequencies.values.to_numpy()
                alone = n - len(runs)
                shortest = n - least_shared(n, percent) + 1 - alone
                if shortest <= 0:
                    continue  # its prefix holds only runs that no other set has
                lengths = np.arange(shortest, min(shortest + MOST_MATCHES, len(runs) + 1))
                postings = np.cumsum(frequencies - 1)[lengths - 1]
                matches = np.arange(1, len(lengths) + 1)
                best = int(np.argmin(postings + CANDIDATE_COST * postings / matches))
                prefix = runs[: lengths[best]]
                same = np.full((len(prefix), 4), (key.as_py(), n, alone, best + 1))
                out.append((prefix, np.column_stack([same, alone + np.arange(len(prefix))])))
            if out:
                rest = np.concatenate([o[1] for o in out])
                columns = {"run": np.concatenate([o[0] for o in out])} | dict(
                    zip(("row_key", "n", "alone", "matches", "place"), np.ascontiguousarray(rest.T))
                )
                yield pa.record_batch({name: pa.array(values, pa.int64()) for name, values in columns.items()})

    return ordered.mapInArrow(choose, "run long, row_key long, n long, alone long, matches long, place long")


def may_link(percent: int) -> Column:
    """Whether two sets that meet at a run can be similar enough, by where it stands in each.

    Before it they share at most the runs that aren't alone in either, from it on
    at most what the shorter rest holds.
    """
    before = F.least(F.expr("a_place - a_alone"), F.expr("b_place - b_alone"))
    since = F.least(F.expr("a_n - a_place"), F.expr("b_n - b_place"))
    return (before + since) * (100 + percent) >= F.expr("a_n + b_n") * percent


def verify(pairs: DataFrame, ordered: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    for end in ("a", "b"):
        own = ordered.select(F.col("row_key").alias(end), F.col("n").alias(f"{end}_size"), F.col("runs").alias(f"{end}_runs"))
        pairs = pairs.join(own, end)
    same = F.size(F.array_intersect("a_runs", "b_runs"))
    return pairs.where(same * (100 + percent) >= (F.col("a_size") + F.col("b_size")) * percent).select("a", "b")


def side(postings: DataFrame, name: str) -> DataFrame:
    return postings.select("run", *[F.col(c).alias(f"{name}_{c}") for c in postings.columns if c != "run"])


def central_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Each set with the central set it shares most postings with: at most one pair per set."""
    fields = ("alone", "row_key", "n", "root", "place")
    member = F.struct(*fields)
    centres = postings.groupBy("run").agg(F.min(member).alias("centre"), F.count("*").alias("sets")).where("sets > 1")
    flat = centres.select("run", *[F.col(f"centre.{c}").alias(f"b_{c}") for c in fields])
    met = side(postings, "a").join(flat, "run").where((F.col("a_root") != F.col("b_root")) & may_link(percent))
    counted = met.groupBy(F.col("a_row_key").alias("a"), F.col("b_row_key").alias("b")).count()
    return counted.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))


def remaining_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """All pairs between different components whose prefixes share enough runs to be verified.

    A pair comes up once, at the first run that its prefixes share. What two sets
    share is at most that of their prefixes plus the rest of one of them.
    """
    mixed = postings.groupBy("run").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    left = postings.join(mixed.select("run"), "run", "left_semi")
    in_order = F.sort_array(F.collect_list(F.struct("place", "run")))
    concerned = postings.join(left.select("row_key").distinct(), "row_key", "left_semi")
    prefixes = concerned.groupBy("row_key").agg(in_order.alias("runs")).select("row_key", F.col("runs.run").alias("prefix"))
    known = left.join(prefixes, "row_key")
    a, b = side(known, "a"), side(known, "b")
    shared = F.array_intersect("a_prefix", "b_prefix")
    rest = F.greatest(
        F.expr("a_n - a_alone - size(a_prefix)"),
        F.expr("b_n - b_alone - size(b_prefix)"),
    )
    enough = (F.size(shared) >= F.least("a_matches", "b_matches")) & (
        (F.size(shared) + rest) * (100 + percent) >= F.expr("a_n + b_n") * percent
    )
    on = (a["run"] == b["run"]) & F.expr("a_root < b_root") & may_link(percent) & enough & (shared[0] == a["run"])
    return a.join(b, on).select(F.col("a_row_key").alias("a"), F.col("b_row_key").alias("b"))


def with_roots(postings: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Postings with the component of their set; a set without links is its own."""
    if roots is None:
        return postings.withColumn("root", F.col("row_key"))
    own = roots.select(F.col("node").alias("row_key"), "root")
    return postings.join(own, "row_key", "left").withColumn("root", F.coalesce("root", "row_key"))


def similar_documents(
    spark: SparkSession, documents: DataFrame, run_words: int = RUN_WORDS, percent: int = LEAST_PERCENT
) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, n_shingles, component_id, and the row's row_key and root.

    root tells components apart even where no row has an id; it is null for a text without words.
    """
    described = store(spark, describe_sets(documents, run_words, percent), "sets")
    classes = described.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"), F.first("prefix").alias("prefix")
    )
    chosen = store(spark, screen(classes, percent), "screened")
    ordered = store(spark, order_runs(full_sets(documents, chosen, run_words)), "ordered-sets")
    postings = store(spark, choose_prefixes(ordered, percent), "postings")

    links, roots = None, None
    for step in [central_pairs] * CENTRE_ROUNDS + [remaining_pairs]:
        found = store(spark, verify(step(with_roots(postings, roots), percent), ordered, percent), "links")
        links = found if links is None else links.unionAll(found)
        roots = connected_components(spark, links)

    members = described.select("set_key", "row_key", "doc_id").where("n_shingles > 0")
    per_class = members.groupBy("set_key").agg(F.min("row_key").alias("node"), F.min("doc_id").alias("smallest"))
    rooted = per_class.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    by_class = store(spark, rooted.join(smallest, "root").select("set_key", "component_id", "root"), "components")
    own = described.select("row_key", "doc_id", "n_shingles", "set_key")
    return own.join(by_class, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "row_key", "root"
    )


def distinct_documents(spark: SparkSession, documents: DataFrame, run_words: int, percent: int) -> DataFrame:
    """The documents without near copies: of each component, one row with the smallest id stays.

    Documents without words have no copies and stay.
    """
    found = store(spark, similar_documents(spark, documents, run_words, percent), "similar").where("n_shingles > 0")
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    first = found.groupBy("root").agg(smallest.alias("kept")).select("kept.row_key")
    copies = found.groupBy("row_key").count().join(first.withColumn("first", F.lit(True)), "row_key", "left")
    # Rows equal in id and text have one key; where such a row stays, it stays once.
    unsure = store(spark, copies.where("first is null or count > 1").select("row_key", "first"), "near-copies")
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row_key"))
    single = join_small(rows, unsure.select("row_key"), "row_key", "left_anti")
    repeated = join_small(rows, unsure.where("first").select("row_key"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return single.unionAll(repeated).select("document.*")

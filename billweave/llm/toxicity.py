"""Scores texts for toxicity with two class-conditional Kneser-Ney models.

One model learns from texts labelled toxic, the other from ordinary ones. A
word's probability in a class rests on its continuation count: how many
different words it follows there. A discount takes some of each count away and
hands it to backoff counts that both classes share, so an expression that is
rare in both classes has the same likelihood in both and says nothing. The
discount grows with the count's own chance variation: in a large vocabulary
thousands of words stand in one class by chance, and these must not look like
insults. Continuation counts also keep a text with thousands of copies from
weighing more than one text.

A text is as toxic as its worst passage: log-likelihoods are compared over windows
of each length in `WINDOWS` and divided by the square root of the length, to which
their chance variation grows, and the highest value counts. So one insult weighs
alike in a short and in a very long text. A logistic curve, fitted on labelled rows
that the models haven't seen, turns the worst passage into a score from 0 to 1.

Words are counted under their 64-bit hashes over all labelled training rows.
Only words that keep some of their count after the discount are gathered, since
all others have one and the same ratio; their number grows with the vocabulary.
The two-parameter curve alone is fitted on at most `CURVE_ROWS` rows.

Defined results for odd rows: null and empty texts have no words and get the
score of a neutral text; rows without a label or id only get scores; if either
class has no training row, every score is 0. Labels for a repeated id agree on
the highest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billweave.llm.storage import store
from billweave.llm.words import BASE, IS_PUNCTUATION, LOWER, blocks, hash_words, mix, text_bytes
from billweave.session import join_small

# Texts are compared by windows of these many words: single expressions to sentences.
WINDOWS = (1, 2, 4, 8, 16)
CURVE_ROWS = 50_000
TOXIC_SCORE = 0.7


def id_hash(doc_id: Column) -> Column:
    """crc32 of the id as text; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring and never learnt from."""
    return F.coalesce(id_hash(doc_id) % 3 == 1, F.lit(False))


def fits_curve(doc_id: Column) -> Column:
    """Among rows that may be learnt from, every fifth fits the curve instead of the models."""
    return F.floor(id_hash(doc_id) / 3) % 5 == 0


def hashed_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(texts)
    for first, last in blocks(offsets):
        part = LOWER[data[offsets[first] : offsets[last]]]
        yield hash_words(part, offsets[first : last + 1] - offsets[first], IS_PUNCTUATION)


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct pairs of a word and the word before it in each batch; the pair's last bit is the class."""
    for batch in batches:
        toxic = np.asarray(batch.column("toxic").to_pylist(), dtype=np.uint64)
        at = 0
        for words, bounds in hashed_blocks(batch.column("text")):
            counts = np.diff(bounds)
            classes = np.repeat(toxic[at : at + len(counts)], counts)
            at += len(counts)
            before = np.concatenate([[np.uint64(0)], words[:-1]])
            before[bounds[:-1][counts > 0]] = 0
            pair = (mix(before * BASE + words) & ~np.uint64(1)) | classes
            _, first = np.unique(pair, return_index=True)
            yield pa.record_batch({"word": pa.array(words[first].view(np.int64)), "pair": pa.array(pair[first].view(np.int64))})


def kept(count: Column) -> Column:
    """What a continuation count keeps after its discount, one and a half standard deviations plus 1."""
    return F.greatest(count - 1 - 1.5 * F.sqrt(count), F.lit(0.0))


def word_ratios(spark: SparkSession, labelled: DataFrame) -> DataFrame | None:
    """Per word, the log-likelihood in the toxic model less that in the ordinary one.

    Holds the words that keep some of their count in either class. All others share one
    ratio, which is taken off every word's, so that a word not listed counts as 0.
    Returns None if a class has no words.
    """
    pairs = labelled.select("text", "toxic").mapInArrow(neighbours, "word long, pair long").distinct()
    in_class = F.col("pair").bitwiseAND(F.lit(1))
    counted = pairs.groupBy("word").agg(
        F.sum(in_class).cast("double").alias("toxic"), F.sum(1 - in_class).cast("double").alias("ordinary")
    )
    words = store(spark, counted.withColumns({"kept_toxic": kept(F.col("toxic")), "kept_ordinary": kept(F.col("ordinary"))}), "word-counts")
    total = words.agg(*[F.sum(c).alias(c) for c in ("toxic", "ordinary", "kept_toxic", "kept_ordinary")]).first()
    if not total["toxic"] or not total["ordinary"]:
        return None
    shared = (F.col("toxic") + F.col("ordinary")) / (total["toxic"] + total["ordinary"])

    def likelihood(name: str) -> Column:
        return (F.col(f"kept_{name}") + (total[name] - total[f"kept_{name}"]) * shared) / total[name]

    unlisted = np.log((1 - total["kept_toxic"] / total["toxic"]) / (1 - total["kept_ordinary"] / total["ordinary"]))
    ratio = F.log(likelihood("toxic") / likelihood("ordinary")) - float(unlisted)
    return words.where("kept_toxic > 0 OR kept_ordinary > 0").select("word", ratio.cast("float").alias("ratio"))


@dataclass(frozen=True)
class WordRatios:
    """Log ratios by word hash, in hash order."""

    words: np.ndarray
    ratios: np.ndarray

    def of(self, words: np.ndarray) -> np.ndarray:
        """The ratio of every word; 0 for one that isn't listed."""
        if len(self.words) == 0:
            return np.zeros(len(words))
        words = words.view(np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.ratios[at], 0).astype(np.float64)


def worst_passages(texts: pa.Array, known: WordRatios) -> np.ndarray:
    """Per text, the highest length-normalised log ratio of any window.

    A window that runs over the text's end is filled up with neutral words. 0 without words.
    """
    worst = np.zeros(len(texts))
    at = 0
    for words, bounds in hashed_blocks(texts):
        counts = np.diff(bounds)
        some = counts > 0
        if some.any():
            sums = np.concatenate([[0.0], np.cumsum(known.of(words))])
            first = np.arange(len(words))
            ends = np.repeat(bounds[1:], counts)
            windows = [(sums[np.minimum(first + n, ends)] - sums[first]) / np.sqrt(n) for n in WINDOWS]
            worst[at + np.flatnonzero(some)] = np.maximum.reduceat(np.maximum.reduce(windows), bounds[:-1][some])
        at += len(counts)
    return worst


def fit_curve(worst: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Slope and offset of a logistic curve from worst passages to labels.

    Rows of the rarer class weigh more, halfway between the labels' own balance and even
    classes: labelled samples hold few toxic texts, and missing one costs more.
    """
    x = np.column_stack([worst, np.ones(len(worst))])
    weights = np.zeros(2)
    ridge = np.diag([0.01, 1e-6])
    share = np.clip(np.mean(toxic) if len(toxic) else 0.5, 1e-6, 1 - 1e-6)
    weigh = np.where(toxic == 1, 1 / np.sqrt(share), 1 / np.sqrt(1 - share))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (weigh * (toxic - p)) - ridge @ weights
        bend = (x * (weigh * p * (1 - p))[:, None]).T @ x + ridge
        weights = weights + np.clip(np.linalg.solve(bend, slope), -5, 5)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """Word ratios and the curve's slope and offset; None if a class had nothing to learn from."""

    known: WordRatios | None
    weights: np.ndarray | None

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1 of a batch of texts."""
        if self.known is None:
            return np.zeros(len(texts))
        x = worst_passages(texts, self.known) * self.weights[0] + self.weights[1]
        return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def learn_toxicity(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from `documents` (doc_id, text) whose `labels` (doc_id, toxic) aren't held out."""
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    known = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = documents.select("doc_id", "text")
    ratios = word_ratios(spark, join_small(texts, known.where(~fits_curve(F.col("doc_id"))), "doc_id", "inner"))
    if ratios is None:
        return ToxicityModel(None, None)
    table = ratios.toArrow()
    order = np.argsort(table.column("word").to_numpy())
    found = WordRatios(table.column("word").to_numpy()[order], table.column("ratio").to_numpy()[order])
    shared = spark.sparkContext.broadcast(found)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            worst = worst_passages(batch.column("text"), shared.value)
            yield pa.record_batch({"worst": pa.array(worst), "toxic": batch.column("toxic").cast(pa.float64())})

    bounded = known.where(fits_curve(F.col("doc_id"))).orderBy(id_hash(F.col("doc_id")), "doc_id").limit(CURVE_ROWS)
    unseen = join_small(texts, bounded, "doc_id", "inner").select("text", "toxic")
    rows = unseen.mapInArrow(compare, "worst double, toxic double").toArrow()
    return ToxicityModel(found, fit_curve(rows.column("worst").to_numpy(), rows.column("toxic").to_numpy()))


def toxicity_scores(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 from TOXIC_SCORE on)."""
    model = spark.sparkContext.broadcast(learn_toxicity(spark, documents, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "score": pa.array(model.value.score(batch.column("text")))}
            )

    scored = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def civil_documents(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't predicted toxic, with their own columns."""
    model = spark.sparkContext.broadcast(learn_toxicity(spark, documents, labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.value.score(batch.column("text")) < TOXIC_SCORE))

    return documents.mapInArrow(keep, documents.schema)

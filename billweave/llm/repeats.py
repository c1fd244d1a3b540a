"""Removes long passages that occur more than once in a corpus.

A byte goes if a string of `LENGTH` bytes that covers it also starts anywhere
else, in the same text or another one.

To bring equal strings together without comparing all texts, every text is cut
into sections: stretches of starting points whose strings share the same smallest
hash. Equal strings have the same smallest hash, so they always meet under the
same key. Equal sections are counted, not gathered: a section that occurs twice
is repeated as a whole. Only sections that differ under one key are indexed, one
copy of each, with the run-compressed index of `run_index`. A key with more than
`CROWDED` different sections isn't given to one task: its strings are counted by
fingerprint across all tasks.

Defined results for odd rows: a null text is empty; texts shorter than `LENGTH`
bytes are kept whole; of repeated rows each is a text of its own, so what they
share goes from all of them; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billweave.llm.run_index import gram_hashes, prefix_hashes, repeated_strings, sliding, string_hashes
from billweave.llm.storage import store
from billweave.llm.words import BASE, mix, text_bytes
from billweave.session import BROADCAST_MAX_ROWS

LENGTH = 400
KEY_BYTES = 16
CROWDED = 20_000
# Sections are indexed in groups of about this many bytes.
GROUP_BYTES = 8 << 20
SECTION = "row_key long, key long, print long, first int, last int, cyclic boolean"


def keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long"), "text")


def cut_sections(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sections of one text: key, fingerprint, first and last starting point, and whether the key recurs inside."""
    eight = gram_hashes(data)
    grams = mix(eight[:-8] * BASE + eight[8:])
    width = LENGTH - KEY_BYTES + 1
    smallest = sliding(grams, width, np.minimum, np.iinfo(np.uint64).max)
    cut = np.flatnonzero(smallest[1:] != smallest[:-1]) + 1
    first = np.concatenate([[0], cut])
    last = np.concatenate([cut, [len(smallest)]]) - 1
    keys = smallest[first]
    prints = string_hashes(*prefix_hashes(data), first, last + LENGTH)
    cyclic = [np.count_nonzero(grams[a : b + width] == k) > 1 for a, b, k in zip(first, last, keys)]
    return keys, prints, first, last, np.array(cyclic)


def sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        row_keys = batch.column("row_key").to_numpy()
        found = [
            (np.full(len(own[0]), row_keys[i]), *own)
            for i in np.flatnonzero(np.diff(offsets) >= LENGTH)
            for own in [cut_sections(data[offsets[i] : offsets[i + 1]])]
        ]
        if found:
            row_key, key, prints, first, last, cyclic = (np.concatenate(c) for c in zip(*found))
            yield pa.record_batch(
                {
                    "row_key": pa.array(row_key),
                    "key": pa.array(key.view(np.int64)),
                    "print": pa.array(prints.view(np.int64)),
                    "first": pa.array(first.astype(np.int32)),
                    "last": pa.array(last.astype(np.int32)),
                    "cyclic": pa.array(cyclic),
                }
            )


def join_lists(documents: DataFrame, rows: DataFrame, name: str, how: str) -> DataFrame:
    """Join `rows` to their documents, as one list per document; broadcast only if `rows` is small enough."""
    fields = [c for c in rows.columns if c != "row_key"]
    lists = rows.groupBy("row_key").agg(F.collect_set(F.struct(*fields)).alias(name))
    return documents.join(F.broadcast(lists) if rows.count() <= BROADCAST_MAX_ROWS else lists, "row_key", how)


def section_texts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of sections: row_key, key, first and text."""

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            rows = [
                {"row_key": key, "key": s["key"], "first": s["first"],
                 "text": data[offsets[i] + s["first"] : offsets[i] + s["last"] + LENGTH].tobytes()}
                for i, (key, own) in enumerate(zip(batch.column("row_key").to_pylist(), batch.column("wanted").to_pylist()))
                for s in own
            ]
            yield pa.RecordBatch.from_pylist(
                rows, pa.schema([("row_key", pa.int64()), ("key", pa.int64()), ("first", pa.int32()), ("text", pa.binary())])
            )

    texts = join_lists(keyed(documents).drop("doc_id"), wanted.select("row_key", "key", "first", "last"), "wanted", "inner")
    sliced = texts.mapInArrow(slice_texts, "row_key long, key long, first int, text binary")
    return sliced.dropDuplicates(["row_key", "first"])


def stretches(text: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions in order as stretches without gaps: text, first and last position."""
    begins = np.concatenate([[True], (text[1:] != text[:-1]) | (position[1:] != position[:-1] + 1)])[: len(text)]
    at = np.flatnonzero(begins)
    return text[at], position[at], position[np.concatenate([at[1:], [len(text)]]) - 1] if len(at) else position[at]


def index_group(table: pa.Table) -> pa.Table:
    """Repeated starting points among the sections of a group of keys, as stretches per document."""
    data, offsets = text_bytes(table.column("text"))
    texts = [data[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    text, first, last = stretches(*repeated_strings(texts, LENGTH))
    at = table.column("first").to_numpy()[text]
    return pa.table(
        {
            "row_key": pa.array(table.column("row_key").to_numpy()[text]),
            "first": pa.array((at + first).astype(np.int32)),
            "last": pa.array((at + last).astype(np.int32)),
        }
    )


def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of a section by its fingerprint."""
    for batch in batches:
        for row_key, first, text in zip(*(batch.column(c).to_pylist() for c in ("row_key", "first", "text"))):
            begins = np.arange(len(text) - LENGTH + 1)
            prints = string_hashes(*prefix_hashes(np.frombuffer(text, np.uint8)), begins, begins + LENGTH)
            yield pa.record_batch(
                {
                    "row_key": pa.array(np.full(len(begins), row_key)),
                    "first": pa.array((begins + first).astype(np.int32)),
                    "print": pa.array(prints.view(np.int64)),
                }
            )


def repeated_starts(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Stretches of starting points whose strings occur elsewhere too: row_key, first, last."""
    cut = store(spark, keyed(documents).select("row_key", "text").mapInArrow(sections, SECTION), "sections")
    counted = store(
        spark,
        cut.groupBy("key", "print").agg(F.count("*").alias("copies"), F.min(F.struct("row_key", "first", "last", "cyclic")).alias("one")),
        "distinct-sections",
    )
    copied = counted.where("copies > 1").select("key", "print")
    whole = cut.join(copied, ["key", "print"], "left_semi").select("row_key", "first", "last")

    per_key = counted.groupBy("key").agg(F.count("*").alias("different"), F.max("one.cyclic").alias("recurs"))
    unsure = per_key.where("different > 1 or recurs")
    wanted = store(spark, counted.join(unsure, "key").select("key", "different", "one.*"), "unsure-sections")
    size = wanted.agg(F.sum(F.col("last") - F.col("first") + LENGTH)).first()[0] or 0

    few = section_texts(documents, wanted.where(F.col("different") <= CROWDED))
    groups = F.pmod("key", F.lit(size // GROUP_BYTES + 1)).alias("group")
    indexed = few.groupBy(groups).applyInArrow(index_group, "row_key long, first int, last int")

    crowded = wanted.where(F.col("different") > CROWDED)
    if not crowded.isEmpty():
        strings = store(spark, section_texts(documents, crowded).mapInArrow(fingerprints, "row_key long, first int, print long"), "strings")
        twice = strings.groupBy("print").count().where("count > 1")
        more = strings.join(twice, "print", "left_semi").select("row_key", "first", F.col("first").alias("last"))
        indexed = indexed.unionAll(more)
    return whole.unionAll(indexed)


def remove_spans(text: bytes, starts: list[tuple[int, int]]) -> tuple[list[bytes], int, int]:
    """The pieces of a text left without repeated strings, and how many bytes and runs went."""
    spans: list[list[int]] = []
    for first, last in sorted(starts):
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], last + LENGTH)
        else:
            spans.append([first, last + LENGTH])
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at:first])
        at = end
    return [*kept, text[at:]], sum(b - a for a, b in spans), len(spans)


def remaining_texts(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, the bytes `kept` of its text, n_bytes, n_removed and n_spans.

    A cut can fall inside a character, so what is left is returned as bytes.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, starts in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("starts").to_pylist()):
                raw = (text.as_py() or "").encode()
                kept, removed, runs = remove_spans(raw, [(s["first"], s["last"]) for s in starts or ()])
                rows.append((doc_id, b"".join(kept), len(raw), removed, runs))
            names = ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.binary(), *[pa.int64()] * 3]
            yield pa.record_batch({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)})

    starts = store(spark, repeated_starts(spark, documents), "repeated-starts")
    return join_lists(keyed(documents), starts, "starts", "left").select("doc_id", "text", "starts").mapInArrow(
        remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )


def without_repeats(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, n_bytes, n_removed, n_spans and kept_sha256."""
    return remaining_texts(spark, documents).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")

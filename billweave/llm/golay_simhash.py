"""Finds near copies by SimHash fingerprints under the keys of a Golay code.

A fingerprint has 64 bits: each is set if it is set in over half of the hashes of
a text's word runs. Two texts are linked when their fingerprints differ in at most
`MOST_ERRORS` = 3 bits. To find such pairs without comparing all, a fingerprint is
cut into three segments. With at most three differing bits, two of the segments
differ in at most one bit each. Each segment is read as a word of the perfect
(23, 12) Golay code, where every word lies within 3 bits of exactly one codeword.
If two words differ in at most one bit, the nearest codeword of either lies within
4 bits of the other, and few codewords do (one, or six for words that lie 3 bits
off). So for every pair of segments a fingerprint is filed under the nearest
codeword of the one and each codeword near the other, and the other way round;
fingerprints that meet under a key are compared exactly. No link is lost.

Equal fingerprints are one row throughout, so copies never form pairs.

Defined results for odd rows: a text with fewer words than a run is one run; null,
empty and blank texts have the fingerprint 0 and link like any other; rows without
an id take part and never name a component unless no member has an id; repeated
rows are rows of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billweave.llm.components import connected_components
from billweave.llm.storage import store

RUN_WORDS = 3
MOST_ERRORS = 3
HASH_SEED = 42
# Runs are hashed and counted in blocks of this many, which bounds the memory of a very long text.
BLOCK_RUNS = 1 << 16

CODE_BITS = 23
CHECK_BITS = 11
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code.
GENERATOR = 0b101011100011
# First bit and length of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

LOWER = bytes(range(ord("A"))) + bytes(range(ord("a"), ord("z") + 1)) + bytes(range(ord("Z") + 1, 256))


def fingerprint(text: str | None, run_words: int = RUN_WORDS) -> int:
    """The SimHash of a text's runs of words, repeats included; ASCII letters count as lower case."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    n = max(len(words) - run_words + 1, 1)
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, n, BLOCK_RUNS):
        part = words[first : min(first + BLOCK_RUNS, n) + run_words - 1]
        runs = zip(*[part[k:] for k in range(run_words)]) if len(words) >= run_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of a stream of texts, as signed 64-bit numbers."""
    for batch in batches:
        found = np.array([fingerprint(text.as_py()) for text in batch.column("text")], dtype=np.uint64)
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "print": pa.array(found.view(np.int64))})


def checks(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words after division by the generator; 0 for codewords only."""
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        words = np.where(words >> bit & 1, words ^ (GENERATOR << (bit - CHECK_BITS)), words)
    return words


def near_errors() -> np.ndarray:
    """Per remainder, the bits to flip to reach each codeword within 4 bits, the nearest first.

    A remainder with only one such codeword repeats it.
    """
    patterns = np.array([sum(1 << bit for bit in bits) for n in range(5) for bits in combinations(range(CODE_BITS), n)])
    found: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for check, pattern in zip(checks(patterns), patterns):
        found[check].append(int(pattern))
    most = max(map(len, found))
    return np.array([errors + errors[:1] * (most - len(errors)) for errors in found])


NEAR_ERRORS = near_errors()


def near_codewords(segment: np.ndarray) -> np.ndarray:
    """Indices of the codewords within 4 bits of each word, one row per word, the nearest first."""
    return (segment[:, None] ^ NEAR_ERRORS[checks(segment)]) >> CHECK_BITS


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys to file fingerprints under: (row, key, whether the first segment is read exactly)."""
    near = [near_codewords((prints >> np.uint64(at)).astype(np.int64) & ((1 << n) - 1)) for at, n in SEGMENTS]
    rows, keys, exact = [], [], []
    for pair, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        for first_exact in (True, False):
            one = near[i][:, :1] if first_exact else near[i]
            two = near[j] if first_exact else near[j][:, :1]
            key = (pair << 24 | one << 12 | two).astype(np.int64)
            fresh = np.ones(key.shape, dtype=bool)
            fresh[:, 1:] = key[:, 1:] != key[:, :1]
            rows.append(np.nonzero(fresh)[0])
            keys.append(key[fresh])
            exact.append(np.full(len(keys[-1]), first_exact))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(exact)


def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fingerprint under all of its keys."""
    for batch in batches:
        prints = batch.column("print").to_numpy()
        rows, keys, exact = segment_keys(prints.view(np.uint64))
        yield pa.record_batch({"key": pa.array(keys), "exact": pa.array(exact), "print": pa.array(prints[rows])})


def close_fingerprints(spark: SparkSession, prints: DataFrame) -> DataFrame:
    """All pairs (a, b) of the distinct fingerprints in `prints` that differ in at most 3 bits."""
    keyed = store(spark, prints.select("print").mapInArrow(filed, "key long, exact boolean, print long"), "print-keys")
    a = keyed.where("exact").select("key", F.col("print").alias("a"))
    b = keyed.where("NOT exact").select("key", F.col("print").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_ERRORS
    return a.join(b, (a["key"] == b["key"]) & (F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def fingerprint_components(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, fingerprint and component_id.

    component_id is the smallest id that links lead to, the document's own included.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    printed = store(spark, texts.mapInArrow(fingerprints, "doc_id long, print long"), "fingerprints")
    classes = store(spark, printed.groupBy("print").agg(F.min("doc_id").alias("smallest")), "print-classes")
    roots = connected_components(spark, store(spark, close_fingerprints(spark, classes), "print-links"))
    rooted = classes.join(roots, classes["print"] == roots["node"], "left").withColumn("root", F.coalesce("root", "print"))
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    by_print = store(spark, rooted.join(smallest, "root").select("print", "component_id"), "print-components")
    return printed.join(by_print, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )

"""Vectorised hashing of words and word shingles for Arrow batches of texts.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Its hash is a polynomial over its UTF-8 bytes,
so a whole batch is hashed with a few array operations and without making a
Python string per word. Hashes are equal on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
# Texts are hashed together in blocks of about this many bytes, which fit the CPU caches.
BLOCK_BYTES = 1 << 18

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Separators when punctuation isn't part of a word: all of ASCII but letters and digits.
IS_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, modulo 2**64."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), BLOCK_BYTES)
        for base, name in ((int(BASE), "_powers"), (pow(int(BASE), -1, 1 << 64), "_inverse_powers")):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[:n], _inverse_powers[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offset at which each begins (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about BLOCK_BYTES together; a longer text is a block of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def hash_words(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in `data`, and where each text's words begin."""
    n = len(data)
    if n == 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    solid = ~separators[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = offsets[:-1][offsets[:-1] < n]
    begins[inner] = solid[inner]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if len(starts) == 0:
        return np.zeros(0, dtype=np.uint64), bounds
    power, inverse = powers_of_base(n)
    values = (data.astype(np.uint64) + np.uint64(1)) * power
    values *= solid
    return mix(np.add.reduceat(values, starts) * inverse[starts]), bounds


def hash_shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words inside each text, and where each text's runs begin.

    A text with fewer words, but at least one, has its whole word sequence as its only run.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    # Where each run begins among the words, and how many words it has.
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        here = length > k
        if here.all():
            total = mix(total * BASE + words[at + k])
        else:
            total[here] = mix(total[here] * BASE + words[at[here] + k])
    return total, out_bounds


def shingle_sets(texts: pa.Array, size: int, lower: bool = True) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of `size` words (ASCII letters lower-cased)."""
    data, offsets = text_bytes(texts)
    for first, last in blocks(offsets):
        part = data[offsets[first] : offsets[last]]
        words, bounds = hash_words(LOWER[part] if lower else part, offsets[first : last + 1] - offsets[first])
        runs, ends = hash_shingles(words, bounds, size)
        for a, b in zip(ends[:-1], ends[1:]):
            one = np.sort(runs[a:b])
            yield one[np.concatenate([[True], one[1:] != one[:-1]])] if b > a else one

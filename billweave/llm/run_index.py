"""A run-compressed index that finds long byte strings occurring more than once.

Texts are parsed into phrases that end where the text itself says so (at local
minima of a hash), so equal strings have equal phrases wherever they stand. The
phrase sequences are suffix-sorted and their Burrows-Wheeler transform is cut
into runs. Only at the ends of runs is the match with the neighbouring suffix
measured; streaming through the text, every other position matches one phrase
less than the position before it. That gives, for every phrase, how far the text
from there on occurs elsewhere too: its matching statistic.

A string of `length` bytes can only be repeated where its inner phrases are. What
passes is confirmed by comparing 64-bit fingerprints of the whole strings.
"""

from __future__ import annotations

import numpy as np

from billweave.llm.words import BASE, mix, powers_of_base

# A phrase ends at least every SPAN bytes; GRAM bytes are hashed at each position.
SPAN, GRAM = 32, 8
# Bytes on either side that decide whether a phrase ends at a position.
MARGIN = SPAN + GRAM


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 8 bytes at every position that has them."""
    grams = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, GRAM)).view(np.uint64).ravel()
    return mix(grams * BASE)


def sliding(values: np.ndarray, width: int, take: np.ufunc, rest: int) -> np.ndarray:
    """Smallest or largest value of every `width` neighbours."""
    padded = np.concatenate([values, np.full(-len(values) % width, rest, dtype=values.dtype)]).reshape(-1, width)
    ahead = take.accumulate(padded, axis=1).ravel()
    behind = take.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return take(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums, and the factors that make a difference of two independent of its place."""
    power, inverse = powers_of_base(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
    return sums, inverse


def string_hashes(sums: np.ndarray, inverse: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the strings between two arrays of positions."""
    return mix((sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))


def phrase_starts(data: np.ndarray) -> np.ndarray:
    """Positions whose hash is the smallest of some SPAN neighbours."""
    if len(data) < 2 * MARGIN:
        return np.zeros(0, dtype=np.int64)
    hashes = gram_hashes(data)
    lowest = sliding(hashes, SPAN, np.minimum, np.iinfo(np.uint64).max)
    around = np.concatenate([np.zeros(SPAN - 1, np.uint64), lowest, np.zeros(SPAN - 1, np.uint64)])
    return np.flatnonzero(sliding(around, SPAN, np.maximum, 0) == hashes)


def suffix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols, until all differ.

    Stopping earlier would cap the matches inside a long stretch that repeats itself.
    """
    levels = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)]
    step = 1
    while levels[-1].max() + 1 < len(symbols):
        ranks = levels[-1].astype(np.int64)
        following = np.zeros(len(ranks), dtype=np.int64)
        following[:-step] = ranks[step:] + 1
        levels.append(np.unique(ranks * (len(ranks) + 1) + following, return_inverse=True)[1].astype(np.int32))
        step *= 2
    return levels


def common_symbols(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at a and b have in common at their start."""
    a, b, same = a.copy(), b.copy(), np.zeros(len(a), dtype=np.int64)
    n = len(levels[0])
    for level in reversed(range(len(levels))):
        inside = (a < n) & (b < n)
        equal = np.zeros(len(a), dtype=bool)
        equal[inside] = levels[level][a[inside]] == levels[level][b[inside]]
        for moved in (a, b, same):
            moved[equal] += 1 << level
    return same


def matching_statistics(symbols: np.ndarray) -> np.ndarray:
    """Per position, how many symbols from there on also occur somewhere else."""
    n = len(symbols)
    levels = suffix_ranks(symbols)
    suffixes = np.argsort(levels[-1], kind="stable")
    # The transform: the symbol before each suffix. A run is a stretch of equal ones.
    transform = symbols[suffixes - 1]
    cut = np.flatnonzero(transform[1:] != transform[:-1]) + 1
    statistics = np.zeros(n, dtype=np.int64)
    positions = np.arange(n)
    for ends, neighbours in ((cut, cut - 1), (cut - 1, cut)):
        sampled = np.full(n, -1, dtype=np.int64)
        sampled[suffixes[ends]] = common_symbols(levels, suffixes[ends], suffixes[neighbours])
        outer = suffixes[0] if ends is cut else suffixes[-1]
        sampled[outer] = 0  # the first suffix has none before it, the last none after it
        latest = np.maximum.accumulate(np.where(sampled >= 0, positions, 0))
        np.maximum(statistics, np.maximum(sampled[latest], 0) - (positions - latest), out=statistics)
    return statistics


def repeated_strings(texts: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where strings of `length` bytes begin that occur more than once in `texts`: text number, position."""
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    # Texts are hashed one by one, as tables over all their bytes would take many times their size.
    starts, phrases = [], []
    for t in texts:
        own = phrase_starts(t)
        starts.append(own)
        phrases.append(string_hashes(*prefix_hashes(t), own, np.append(own[1:], len(t))[: len(own)]))
    counts = np.array([len(s) for s in starts])
    # One symbol per phrase; the last phrase of a text is cut off and gets a symbol of its own.
    symbols = np.concatenate(phrases)
    ends = np.cumsum(counts)[counts > 0] - 1
    symbols[ends] = mix(np.arange(1, len(ends) + 1, dtype=np.uint64))
    statistics = matching_statistics(symbols)

    # Strings whose inner phrases occur elsewhere too.
    possible, hashed = [], []
    for t, own, at, phrase in zip(texts, starts, offsets, np.cumsum(counts) - counts):
        before = np.zeros(len(t) + 1, dtype=np.int64)
        before[own + 1] = 1
        before = np.cumsum(before) + phrase
        begins = np.arange(len(t) - length + 1)
        first = before[begins + MARGIN]
        last = before[begins + length - MARGIN] - 1
        begins = begins[statistics[np.minimum(first, len(statistics) - 1)] >= last - first]
        possible.append(begins + at)
        hashed.append(string_hashes(*prefix_hashes(t), begins, begins + length))
    begins, prints = np.concatenate(possible), np.concatenate(hashed)
    del possible, hashed
    order = np.argsort(prints)
    prints = prints[order]
    equal = prints[1:] == prints[:-1]
    repeated = np.zeros(len(begins), dtype=bool)
    repeated[order[1:][equal]] = True
    repeated[order[:-1][equal]] = True
    found = begins[repeated]
    text = np.searchsorted(offsets, found, side="right") - 1
    return text, found - offsets[text]

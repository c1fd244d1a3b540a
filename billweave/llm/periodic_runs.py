"""Finds and removes periodic runs: the same words, over and over, inside a text.

A run is a stretch of words with smallest period q (words q apart are equal) that
no neighbouring word extends, with at least `LEAST_REPEATS` periods and
`LEAST_WORDS` words. Texts such as menus, logs or a model's loops hold them.

Texts are first compressed into a grammar by Re-Pair: pairs of neighbouring
symbols that occur more than once become new symbols, the frequent ones first,
until no pair repeats. What is left of each text is then joined up in a balanced
tree. Every run lies across the middle of exactly one symbol that contains it
whole. So the runs across a symbol's middle are looked for once per symbol, however
often its words occur, and carried over to all places where the symbol stands.
There a run may be a part of a longer one; parts are merged away at the end.

Short texts are worked on together in blocks, which share one grammar.

Defined results for odd rows: null, empty and blank texts have no words and no
runs, and nothing is left of them; repeated rows and rows without an id are rows
of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billweave.llm.words import blocks, hash_words, mix, text_bytes

LEAST_WORDS = 24
LEAST_REPEATS = 3
COUNT_BITS = 18
# A run holds at least 12 words, and one and a half periods, on one side of the middle it
# crosses. So this many words there equal those a period away.
SEED_WORDS = 4
RUNS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))
RUNS_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"

# Stretches of words are compared by two polynomial hashes modulo this prime.
PRIME = (1 << 31) - 1
BASES = (1_000_003, 69_069_069)


class Stretches:
    """Compares stretches of a word sequence in constant time."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.powers, self.sums = [], []
        for base in BASES:
            power = np.ones(len(words) + 1, dtype=np.int64)
            done = 1
            while done < len(power):
                part = power[: min(done, len(power) - done)]
                power[done : done + len(part)] = part * pow(base, done, PRIME) % PRIME
                done += len(part)
            terms = (words + 1) % PRIME * power[:-1] % PRIME
            self.powers.append(power)
            self.sums.append(np.concatenate([[0], np.cumsum(terms)]))
        seed = np.zeros(max(len(words) - SEED_WORDS + 1, 0), dtype=np.uint64)
        for k in range(SEED_WORDS):
            seed = mix(seed + words[k : k + len(seed)].astype(np.uint64) + np.uint64(1))
        self.seeds = seed

    def equal(self, at: np.ndarray, apart: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretch at each place equals the one `apart` words on."""
        same = np.ones(len(at), dtype=bool)
        for power, sums in zip(self.powers, self.sums):
            one = (sums[at + length] - sums[at]) % PRIME * power[apart] % PRIME
            same &= one == (sums[at + apart + length] - sums[at + apart]) % PRIME
        return same

    def reach(self, at: np.ndarray, apart: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from each place on (or up to it) equal those `apart` on, up to `most`."""
        length = np.zeros(len(at), dtype=np.int64)
        step = 1 << int(np.max(most, initial=0)).bit_length()
        while step:
            more = np.flatnonzero(length + step <= most)
            longer = length[more] + step
            first = at[more] if forward else at[more] - longer
            good = more[self.equal(first, apart[more], longer)]
            length[good] += step
            step >>= 1
        return length


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes: the group of every member, and its number in the group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def runs_across(stretches: Stretches, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs across the middle of each span of words: (span, first word, end, period).

    Runs are cut at the span's ends. Of several periods of one stretch the smallest counts.
    """
    spans = np.flatnonzero(high - low >= LEAST_WORDS)
    seeds, found = stretches.seeds, []
    for forward in (True, False):
        # The side that holds most of the run has room for the seed and its copy a period away.
        room = (high - middle if forward else middle - low)[spans] - SEED_WORDS
        periods = np.clip(np.minimum((high - low)[spans] // LEAST_REPEATS, room), 0, None)
        group, number = spread(periods)
        period, span = number + 1, spans[group]
        near = middle[span] if forward else middle[span] - SEED_WORDS
        hit = seeds[near] == seeds[near + period if forward else near - period]
        span, period = span[hit], period[hit]
        found.append((span, period, middle[span] if forward else middle[span] - period))
    span, period, at = (np.concatenate(part) for part in zip(*found))
    end = at + period + stretches.reach(at, period, high[span] - at - period, forward=True)
    first = at - stretches.reach(at, period, at - low[span], forward=False)
    long = end - first >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    span, first, end, period = span[long], first[long], end[long], period[long]
    order = np.lexsort((period, end, first, span))
    span, first, end, period = span[order], first[order], end[order], period[order]
    fresh = np.ones(len(span), dtype=bool)
    fresh[1:] = (span[1:] != span[:-1]) | (first[1:] != first[:-1]) | (end[1:] != end[:-1])
    return span[fresh], first[fresh], end[fresh], period[fresh]


def pairs_to_replace(symbols: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Places of repeated pairs that become symbols together, and the number of each one's pair.

    `joined` tells where a symbol and the next one belong to one text. Where pairs overlap the
    more frequent one wins; equal pairs in a row ("a a a a") are taken every other time.
    """
    at = np.flatnonzero(joined)
    pairs = symbols[at] << 32 | symbols[at + 1]
    hashes = mix(pairs.astype(np.uint64))
    # A pair alone in its slot of a table of counts doesn't repeat; only the others are counted exactly.
    slots = (hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)
    maybe = np.flatnonzero(np.bincount(slots, minlength=1 << COUNT_BITS)[slots] > 1)
    _, pair, counts = np.unique(pairs[maybe], return_inverse=True, return_counts=True)
    counts = counts[pair]
    repeats, counts = maybe[counts > 1], counts[counts > 1]
    if not len(repeats):
        return None
    # Frequencies count by their order of magnitude; within one, a hash decides, so that many places win at once.
    weight = np.zeros(len(symbols) + 1, dtype=np.int64)
    weight[at[repeats]] = np.frexp(counts)[1].astype(np.int64) << 56 | (hashes[repeats] >> np.uint64(8)).astype(np.int64)
    begins = np.flatnonzero(np.concatenate([[True], weight[1:] != weight[:-1]]))
    stretch, number = spread(np.diff(np.append(begins, len(weight))))
    level = weight[begins]
    wins = (level > np.concatenate([[0], level[:-1]])) & (level > np.concatenate([level[1:], [0]]))
    chosen = np.flatnonzero(wins[stretch] & (number % 2 == 0))
    return chosen, symbols[chosen] << 32 | symbols[chosen + 1]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs in a block of texts: first word, end and period, by first word, then period.

    `words` are the word numbers of all texts and `bounds` where each text begins.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    stretches = Stretches(words)
    symbols, starts, ends = words, np.arange(len(words)), np.arange(1, len(words) + 1)
    new_symbol = int(words.max(initial=0)) + 1
    found = [np.zeros((3, 0), dtype=np.int64)]
    repeated = True
    while len(symbols):
        joined = text[starts[:-1]] == text[starts[1:]]
        chosen = pairs_to_replace(symbols, joined) if repeated else None
        if chosen is None:
            # No pair repeats any more: join neighbours two by two within each text.
            repeated = False
            if not joined.any():
                break
            _, number = spread(np.bincount(text[starts], minlength=len(bounds) - 1))
            at = np.flatnonzero(joined & (number[:-1] % 2 == 0))
            pair = np.arange(len(at))
        else:
            at, pair = chosen
        _, first, pair = np.unique(pair, return_index=True, return_inverse=True)
        low, middle, high = starts[at], ends[at], ends[at + 1]
        rule, run_first, run_end, period = runs_across(stretches, low[first], middle[first], high[first])
        if len(rule):
            # Carry each rule's runs over to all places where the rule stands.
            by_rule = np.argsort(pair, kind="stable")
            places = np.bincount(pair)
            run, number = spread(places[rule])
            place = by_rule[(np.cumsum(places) - places)[rule[run]] + number]
            shift = low[place] - low[first][rule[run]]
            found.append(np.stack([run_first[run] + shift, run_end[run] + shift, period[run]]))
        symbols = symbols.copy()
        symbols[at] = new_symbol + pair
        new_symbol += len(first)
        ends = ends.copy()
        ends[at] = high
        stays = np.ones(len(symbols), dtype=bool)
        stays[at + 1] = False
        symbols, starts, ends = symbols[stays], starts[stays], ends[stays]
    return longest_runs(*np.concatenate(found, axis=1))


def longest_runs(first: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs that aren't part of a longer one with their period, each with its smallest period."""
    order = np.lexsort((-end, first, period))
    first, end, period = first[order], end[order], period[order]
    if len(first):
        # The furthest end so far among runs of the same period, which come one after another.
        size = int(end.max()) + 1
        furthest = np.maximum.accumulate(end + period * size) - period * size
        whole = np.concatenate([[True], (end[1:] > furthest[:-1]) | (period[1:] != period[:-1])])
        first, end, period = first[whole], end[whole], period[whole]
        order = np.lexsort((period, end, first))
        first, end, period = first[order], end[order], period[order]
        smallest = np.concatenate([[True], (first[1:] != first[:-1]) | (end[1:] != end[:-1])])
        first, end, period = first[smallest], end[smallest], period[smallest]
        order = np.lexsort((period, first))
        first, end, period = first[order], end[order], period[order]
    return first, end, period


def collapse_texts(texts: pa.Array) -> tuple[list[list[dict[str, int]]], list[str]]:
    """Per text: its runs, and its words without those that repeat a run's first period, joined by spaces."""
    data, offsets = text_bytes(texts)
    all_runs, left = [], []
    for first_text, last_text in blocks(offsets):
        hashes, part = hash_words(
            data[offsets[first_text] : offsets[last_text]], offsets[first_text : last_text + 1] - offsets[first_text]
        )
        numbers = np.unique(hashes, return_inverse=True)[1].astype(np.int64)
        first, end, period = find_runs(numbers, part)
        change = np.zeros(len(numbers) + 1, dtype=np.int64)
        np.add.at(change, first + period, 1)
        np.add.at(change, end, -1)
        kept = np.cumsum(change)[:-1] == 0
        of_text = np.searchsorted(first, part)
        for k in range(last_text - first_text):
            words = data[offsets[first_text + k] : offsets[first_text + k + 1]].tobytes().split()
            runs = [
                {"start": int(first[r] - part[k]), "length": int(end[r] - first[r]), "period": int(period[r])}
                for r in range(of_text[k], of_text[k + 1])
            ]
            if runs:
                words = [words[i] for i in np.flatnonzero(kept[part[k] : part[k + 1]])]
            all_runs.append(runs)
            left.append(b" ".join(words).decode())
    return all_runs, left


def without_runs(documents: DataFrame) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, its runs by first word, and the text without repeats."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = collapse_texts(batch.column("text"))
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "runs": pa.array(runs, RUNS_TYPE), "text": pa.array(texts, pa.string())}
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, RUNS_SCHEMA)

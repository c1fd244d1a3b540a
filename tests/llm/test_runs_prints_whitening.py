"""Periodic runs, SimHash groups and whitened embeddings against brute force. All rows are made up."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest

from billweave.llm import golay_simhash, jobs, periodic_runs, whitening

EXTRA = "doc_id long, text string, component_id string, runs int"


def slow_runs(words):
    """Runs by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(24, 3 * period):
                found.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def patchwork(rng):
    """Words made of repeated stretches, some nested or overlapping, and noise between them."""
    words = []
    for _ in range(rng.integers(1, 6)):
        unit = rng.integers(0, rng.integers(2, 5), rng.integers(1, 14)).tolist()
        words += (unit * int(rng.integers(1, 12)))[: int(rng.integers(1, 120))]
        if rng.random() < 0.3:
            words += rng.integers(0, 50, rng.integers(0, 40)).tolist()
    return [f"w{w}" for w in words]


def test_runs_equal_brute_force():
    rng = np.random.default_rng(5)
    for _ in range(60):
        texts = [patchwork(rng) for _ in range(8)] + [[]]
        runs, left = periodic_runs.collapse_texts(pa.array([" \n".join(words) for words in texts]))
        for words, found, rest in zip(texts, runs, left):
            expected = slow_runs(words)
            assert [(r["start"], r["length"], r["period"]) for r in found] == expected
            dropped = {i for s, n, p in expected for i in range(s + p, s + n)}
            assert rest == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_of_odd_rows_and_long_texts(spark):
    long = "menu item " * 30_000 + "end"
    rows = [(1, None), (2, ""), (3, " \t\n"), (None, "a " * 24), (4, "a " * 23), (5, long), (5, long)]
    table = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], EXTRA)
    found = {(r["doc_id"], r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"], r["collapsed_sha256"]) for r in jobs.run_digests(table).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        (1, 0, None, None, None, None, sha("")), (2, 0, None, None, None, None, sha("")), (3, 0, None, None, None, None, sha("")),
        (None, 1, 0, 24, 1, 24_000, sha("a")), (4, 0, None, None, None, None, sha(" ".join("a" * 23))),
        (5, 1, 0, 60_000, 2, 30_000_000, sha("menu item end")),
    }
    assert jobs.run_digests(table).count() == len(rows) and jobs.run_digests(table.limit(0)).count() == 0


def test_no_close_pair_of_fingerprints_is_lost(spark):
    rng = np.random.default_rng(7)
    centres = rng.integers(0, 1 << 63, 150, dtype=np.uint64) * np.uint64(2) + rng.integers(0, 2, 150, dtype=np.uint64)
    prints = set(map(int, centres)) | {0, (1 << 64) - 1}
    for centre in centres:
        for n in range(1, 6):
            prints.add(int(centre) ^ sum(1 << int(b) for b in rng.choice(64, n, replace=False)))
    values = np.array(sorted(prints), dtype=np.uint64)
    signed = values.view(np.int64).tolist()
    expected = {
        (min(signed[i], signed[j]), max(signed[i], signed[j]))
        for i in range(len(values)) for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 3) if i != j
    }
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    assert len(expected) > 450
    assert {(r["a"], r["b"]) for r in golay_simhash.close_fingerprints(spark, table).collect()} == expected


def test_groups_of_copies_and_odd_rows(spark):
    text = "the quick brown fox jumps over the lazy dog and runs off " * 40
    rows = [(7, text), (3, text.upper()), (3, text.upper()), (None, text), (9, None), (8, " "), (12, ""), (20, "one two"), (21, "One\tTWO"), (None, "alone here now")]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], EXTRA)
    found = sorted(((r["doc_id"], r["component_id"]) for r in golay_simhash.fingerprint_components(spark, table).collect()), key=str)
    assert found == sorted([(7, 3), (3, 3), (3, 3), (None, 3), (9, 8), (8, 8), (12, 8), (20, 20), (21, 20), (None, None)], key=str)
    assert golay_simhash.fingerprint_components(spark, table.limit(0)).count() == 0


def test_whitened_components_equal_dense_ones(spark):
    rng = np.random.default_rng(9)
    mixed = rng.standard_normal((700, 12)) * np.array([5, 5, 4, 3, 2, 2, 1, 1, 1, 1, 0.5, 0]) @ np.linalg.qr(rng.standard_normal((12, 12)))[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(mixed)]
    odd = [(1000, None), (1001, []), (1002, [None] + [0.0] * 11), (1003, [math.nan] + [0.0] * 11), (1004, [math.inf] + [0.0] * 11), (1005, [1.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, component int")
    found = whitening.whitened_components(spark, table, scale=64, offset=1_000_000, count=5).toPandas()
    assert set(found["vec_id"]) == set(range(700)) and len(found) == 700 * 5

    whole = np.floor(64 * mixed).astype(np.int64) + 1_000_000
    centred = whole - whole.sum(axis=0) / 700
    values, axes = np.linalg.eigh(centred.T @ centred / 700)
    values, axes = values[::-1], axes[:, ::-1]
    got = found.sort_values(["vec_id", "component"])["whitened"].to_numpy().reshape(700, 5)
    expected = centred @ axes[:, :5] / np.sqrt(values[:5])
    assert np.abs(got * np.sign((got * expected).sum(axis=0)) - expected).max() < 1e-8
    assert np.allclose(found.groupby("component")["explained"].first(), values[:5] / values.sum())
    deviation = ((700 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert (found["deviation"] == deviation[found["vec_id"]]).all() and found["identity_error"].max() < 1e-9


@pytest.mark.parametrize("size", [1, 2, 3, 30])
def test_equal_eigenvalues_get_orthogonal_components(size):
    matrix = np.diag([3.0] * ((size + 1) // 2) + [1.0] * (size // 2))
    values, axes = whitening.leading_components(matrix, size)
    assert np.allclose(values, np.diag(matrix)) and np.allclose(axes.T @ axes, np.eye(size)) and np.allclose(matrix @ axes, axes * values)


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whitened_components(spark, same, 64).count() == 0
    assert whitening.whitened_components(spark, same.limit(0), 64).count() == 0

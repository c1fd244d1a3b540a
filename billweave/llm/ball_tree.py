"""Exact top-k search by inner product with a ball tree per shard.

Vectors are dealt into shards of about `SHARD_ROWS` rows. Each shard holds its
vectors in a ball tree. No vector in a ball of centre c and radius r can score
more than q.c + |q|r against a query q, so a search visits the nodes with the
highest such bound first and skips every node whose bound is below the query's
k-th best score so far. That score is shared: one shard is searched first, and
all others start from the k-th score found there.

Queries are taken in blocks of at most `QUERY_BLOCK` rows, the only data sent to
every task; each block is searched against all shards in parallel.

Components are whole numbers, floor(scale * x). Scores are exact while a product
fits 53 bits and otherwise computed in 64-bit whole numbers.

Defined results for odd rows: a vector that is null, empty or holds a null or
non-finite component, and a row without an id, take no part; vectors are only
compared with vectors of the same length; repeated rows are rows of their own;
equal scores rank by the smaller id; an empty table gives no result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billweave.llm.storage import store

SHARD_ROWS = 8192
LEAF_ROWS = 128
QUERY_BLOCK = 16384
SHARD_SCHEMA = (
    "dims int, rows binary, ids binary, vectors binary, centres binary, radii binary, spans binary, children binary"
)
FOUND_SCHEMA = "query_row long, query_id long, vec_id long, row long, score long"


def whole_components(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Order of the vectors and the nodes over it: centres, radii, spans of rows, children (-1: leaf)."""
    order = np.arange(len(vectors))
    centres, radii, spans, children = [], [], [], []

    def grow(first: int, last: int) -> int:
        own = vectors[order[first:last]]
        centre = own.mean(axis=0)
        away = np.sqrt(((own - centre) ** 2).sum(axis=1))
        node = len(radii)
        centres.append(centre)
        radii.append(away.max() * (1 + 1e-9) + 1e-6)
        spans.append((first, last))
        children.append((-1, -1))
        if last - first > LEAF_ROWS and away.max() > 0:
            one = own[away.argmax()]
            other = own[((own - one) ** 2).sum(axis=1).argmax()]
            middle = (last - first) // 2
            order[first:last] = order[first:last][np.argpartition(own @ (other - one), middle)]
            children[node] = (grow(first, first + middle), grow(first + middle, last))
        return node

    grow(0, len(vectors))
    return order, {
        "centres": np.array(centres),
        "radii": np.array(radii),
        "spans": np.array(spans, dtype=np.int64),
        "children": np.array(children, dtype=np.int64),
    }


def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per batch and vector length: its vectors in tree order, and the tree."""
    for batch in batches:
        lists = batch.column("vector")
        lengths = np.asarray(lists.value_lengths())
        values = lists.flatten().to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        for dims in np.unique(lengths):
            of = np.flatnonzero(lengths == dims)
            vectors = values[starts[of][:, None] + np.arange(dims)]
            order, tree = build_tree(vectors.astype(np.float64))
            row = {
                "dims": int(dims),
                "rows": batch.column("row").to_numpy()[of][order].tobytes(),
                "ids": batch.column("vec_id").to_numpy()[of][order].tobytes(),
                "vectors": vectors[order].astype(np.int64).tobytes(),
            } | {name: array.tobytes() for name, array in tree.items()}
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema(
                [("dims", pa.int32())] + [(c, pa.binary()) for c in row if c != "dims"]))


class Best:
    """The k best rows so far for each query of a block, and the score to reach."""

    def __init__(self, queries: int, k: int, reach: np.ndarray):
        self.k, self.reach = k, reach.copy()
        self.found: list[list[tuple[int, int, int]]] = [[] for _ in range(queries)]

    def offer(self, query: int, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        merged = self.found[query] + list(zip((-scores).tolist(), ids.tolist(), rows.tolist()))
        merged.sort()
        self.found[query] = merged[: self.k]
        if len(merged) >= self.k:
            self.reach[query] = max(self.reach[query], -merged[self.k - 1][0])


def search_shard(shard: dict, queries: np.ndarray, query_rows: np.ndarray, reach: np.ndarray, k: int) -> Best:
    """Branch and bound over one shard's tree for a block of queries at once."""
    dims = shard["dims"]
    read = lambda name, kind=np.int64: np.frombuffer(shard[name], dtype=kind)
    ids, rows, vectors = read("ids"), read("rows"), read("vectors").reshape(-1, dims)
    centres, radii = read("centres", np.float64).reshape(-1, dims), read("radii", np.float64)
    spans, children = read("spans").reshape(-1, 2), read("children").reshape(-1, 2)
    largest = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * dims
    number = np.float64 if largest < 2**53 else np.int64
    queries_as, vectors_as = queries.astype(number), vectors.astype(number)
    bounds = queries.astype(np.float64) @ centres.T
    bounds += np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))[:, None] * radii
    bounds += np.abs(bounds) * 1e-9 + 0.5
    best = Best(len(queries), k, reach)

    def visit(node: int, active: np.ndarray) -> None:
        active = active[bounds[active, node] >= best.reach[active]]
        if not len(active):
            return
        left, right = children[node]
        if left >= 0:
            first, second = (left, right) if bounds[active, left].sum() >= bounds[active, right].sum() else (right, left)
            visit(first, active)
            visit(second, active)
            return
        a, b = spans[node]
        scores = (queries_as[active] @ vectors_as[a:b].T).astype(np.int64)
        good = (scores >= best.reach[active][:, None]) & (rows[a:b] != query_rows[active][:, None])
        for i in np.flatnonzero(good.any(axis=1)):
            mine = good[i]
            best.offer(active[i], scores[i, mine], ids[a:b][mine], rows[a:b][mine])

    visit(0, np.arange(len(queries)))
    return best


def search_shards(shards: DataFrame, block: dict[int, tuple], k: int) -> DataFrame:
    """The k best rows of every shard for a block of queries, given per vector length."""
    shared = shards.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if shard["dims"] not in shared.value:
                    continue
                query_rows, query_ids, queries, reach = shared.value[shard["dims"]]
                best = search_shard(shard, queries, query_rows, reach, k)
                found = [
                    (int(query_rows[q]), int(query_ids[q]), vec_id, row, -less)
                    for q, rows in enumerate(best.found)
                    for less, vec_id, row in rows
                ]
                columns = list(zip(*found)) or [[]] * 5
                names = ["query_row", "query_id", "vec_id", "row", "score"]
                yield pa.record_batch({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})

    return shards.mapInArrow(search, FOUND_SCHEMA)


def query_block(rows: pa.Table, reach: dict[int, int]) -> dict[int, tuple]:
    """Queries of a block by vector length: rows, ids, vectors and scores to reach."""
    by_length: dict[int, list] = {}
    for row, vec_id, vector in zip(*(rows.column(c).to_pylist() for c in ("row", "vec_id", "vector"))):
        by_length.setdefault(len(vector), []).append((row, vec_id, vector))
    lowest = np.iinfo(np.int64).min
    return {
        dims: (
            np.array([r[0] for r in own], dtype=np.int64),
            np.array([r[1] for r in own], dtype=np.int64),
            np.array([r[2] for r in own], dtype=np.int64),
            np.array([reach.get(r[0], lowest) for r in own], dtype=np.int64),
        )
        for dims, own in by_length.items()
    }


def top_inner_products(
    spark: SparkSession, embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = 256
) -> DataFrame:
    """The k rows with the highest inner product for each query row of `embeddings` (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score.
    """
    vectors = store(
        spark,
        embeddings.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long"),
            whole_components(F.col("embedding"), scale).alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asked"),
        ),
        "vectors",
    )
    dealt = vectors.repartition(max(1, math.ceil(vectors.count() / SHARD_ROWS)))
    shards = store(spark, dealt.select("row", "vec_id", "vector").mapInArrow(build_shards, SHARD_SCHEMA), "ball-trees")
    asked = vectors.where("asked").select("row", "vec_id", "vector")
    blocks = max(1, math.ceil(asked.count() / (QUERY_BLOCK * 0.9)))
    in_block = F.pmod(F.xxhash64("row"), F.lit(blocks))
    first_shard = shards.limit(1)
    found = []
    for block in range(blocks):
        queries = asked.where(in_block == block).toArrow()
        reach: dict[int, int] = {}
        full = F.count("*") >= k
        seeds = search_shards(first_shard, query_block(queries, {}), k).groupBy("query_row")
        for row in seeds.agg(F.min("score").alias("reach"), full.alias("full")).collect():
            if row["full"]:
                reach[row["query_row"]] = row["reach"]
        found.append(store(spark, search_shards(shards, query_block(queries, reach), k), "nearest"))
    ranks = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(ranks))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

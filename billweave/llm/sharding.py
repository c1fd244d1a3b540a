"""Shards documents of near-equal bytes through fixed virtual slots.

Every document hashes to one of `SLOTS` virtual slots, for good. A small,
versioned map says which shard holds each slot. The first version is planned from
the bytes per slot, a table of at most `SLOTS` rows whatever the input. A run that
is given the folder of an earlier run's map edits the latest version and stores the
result as the next one: slots move from the fullest shards to the emptiest ones and
all other documents stay where they are.

Defined results for odd rows: a null text has no bytes (its row still weighs
1), a null id hashes as null, equal rows share a slot and get places one after
the other, and an empty table gives an empty result and a map of empty slots.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billweave.llm.storage import store
from billweave.plans.store import path_exists
from billweave.session import new_work_dir

SLOTS = 8192
MAP_SCHEMA = "version int, slot int, shard int, slot_bytes long, slot_rows long, first_place long"


def slot_of(doc_id: Column, text: Column) -> Column:
    """The virtual slot of a document; it never changes."""
    return F.pmod(F.xxhash64(doc_id, text), F.lit(SLOTS)).cast("int")


def stored_bytes(text: Column) -> Column:
    """Weight of a document: the UTF-8 bytes of its text plus 1."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def spread_slots(slot_bytes: dict[int, int], shards: int) -> dict[int, int]:
    """A first map: the largest slots first, each to the shard that is emptiest so far."""
    emptiest = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(range(SLOTS), key=lambda s: (-slot_bytes.get(s, 0), s)):
        held, shard = heapq.heappop(emptiest)
        placed[slot] = shard
        heapq.heappush(emptiest, (held + slot_bytes.get(slot, 0), shard))
    return placed


def rebalance_slots(placed: dict[int, int], slot_bytes: dict[int, int], shards: int) -> dict[int, int]:
    """Edit a map for new sizes or more shards, moving few slots.

    While it narrows the gap between the fullest and the emptiest shard, the
    largest slot that fits into half of that gap moves from the one to the
    other. Slots of shards that no longer exist are placed anew first.
    """
    placed = dict(placed)
    held = [0] * shards
    of_shard: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    homeless = []
    for slot, shard in placed.items():
        if shard < shards:
            held[shard] += slot_bytes.get(slot, 0)
            of_shard[shard].append((slot_bytes.get(slot, 0), slot))
        else:
            homeless.append((slot_bytes.get(slot, 0), slot))

    def put(size: int, slot: int, shard: int) -> None:
        placed[slot] = shard
        held[shard] += size
        of_shard[shard].append((size, slot))

    for size, slot in sorted(homeless, reverse=True):
        put(size, slot, held.index(min(held)))
    while True:
        fullest, emptiest = held.index(max(held)), held.index(min(held))
        half = (held[fullest] - held[emptiest]) // 2
        fitting = [x for x in of_shard[fullest] if 0 < x[0] <= half]
        if not fitting:
            return placed
        moved = max(fitting)
        of_shard[fullest].remove(moved)
        held[fullest] -= moved[0]
        put(*moved, emptiest)


def measure_slots(sized: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows per slot of (slot, size) rows; at most SLOTS rows reach the driver."""
    rows = sized.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    return {r["slot"]: (r["bytes"], r["rows"]) for r in rows}


def latest_map(spark: SparkSession, folder: str) -> tuple[int, dict[int, int]]:
    """The latest version in a folder of slot maps and its slot to shard map; version 0 is an empty map."""
    if not path_exists(spark, folder):
        return 0, {}
    versions = spark.read.schema(MAP_SCHEMA).parquet(folder)
    latest = versions.agg(F.max("version")).first()[0] or 0
    rows = versions.where(F.col("version") == latest).select("slot", "shard").collect()  # SLOTS rows
    return latest, {r["slot"]: r["shard"] for r in rows}


def next_map(spark: SparkSession, measured: dict[int, tuple[int, int]], shards: int, folder: str | None = None) -> DataFrame:
    """Plan or edit a slot map for the measured slots and store it as the folder's next version.

    The map also holds each slot's first place in its shard. Each version is one file, so a
    run that stops leaves either the whole version or none. Without a folder, a fresh one
    below the session's shared folder is used.
    """
    folder = folder or new_work_dir(spark, "slot-maps")
    latest, placed = latest_map(spark, folder)
    sizes = {slot: size for slot, (size, _) in measured.items()}
    placed = rebalance_slots(placed, sizes, shards) if placed else spread_slots(sizes, shards)
    next_place: dict[int, int] = {}
    rows = []
    for slot in sorted(placed):
        size, count = measured.get(slot, (0, 0))
        shard = placed[slot]
        rows.append((latest + 1, slot, shard, size, count, next_place.get(shard, 0)))
        next_place[shard] = next_place.get(shard, 0) + count
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return spark.read.schema(MAP_SCHEMA).parquet(folder).where(F.col("version") == latest + 1)


def sharded_places(
    spark: SparkSession, documents: DataFrame, shards: int = 16, map_folder: str | None = None
) -> DataFrame:
    """Per document: doc_id, size, text_crc32, law, shard, slot (its place in the shard), grown_shard.

    Shards hold near-equal bytes. With `map_folder`, the slot map stored there is edited. Places in a shard count from 0 without gaps:
    a slot's first place is in the map, and rows are numbered within their slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = store(
        spark,
        documents.select(
            "doc_id",
            stored_bytes(F.col("text")).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            slot_of(F.col("doc_id"), F.col("text")).alias("slot"),
        ),
        "shard-sizes",
    )
    measured = measure_slots(sized)
    slot_map = next_map(spark, measured, shards, map_folder)
    in_slot = Window.partitionBy("slot").orderBy("doc_id", "text_crc32", "size")
    numbered = sized.withColumn("nth", F.row_number().over(in_slot) - 1)
    return numbered.join(F.broadcast(slot_map), "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("first_place") + F.col("nth")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"),
    )


def sharded_documents(
    spark: SparkSession, documents: DataFrame, shards: int = 16, map_folder: str | None = None
) -> DataFrame:
    """The documents with their shard and virtual slot; no document is shuffled for it.

    With `map_folder`, the slot map stored there is edited, so that few documents change their shard.
    """
    slot, size = slot_of(F.col("doc_id"), F.col("text")), stored_bytes(F.col("text"))
    measured = measure_slots(documents.select(slot.alias("slot"), size.alias("size")))
    slot_map = next_map(spark, measured, shards, map_folder).select(F.col("slot").alias("virtual_slot"), "shard")
    rows = documents.select(F.struct("*").alias("document"), slot.alias("virtual_slot"))
    joined = rows.join(F.broadcast(slot_map), "virtual_slot")
    kept = [F.col("document")[c].alias(c) for c in documents.columns if c not in ("shard", "virtual_slot")]
    return joined.select(*kept, "shard", "virtual_slot")

"""Turns trees of replies into formatted training conversations.

Messages point to the message they answer. Every path from a root to a leaf is a
possible conversation; the paths of a tree are ranked by their average message
score, and the best ones are formatted. Ancestors are found by iterative
self-joins that double their reach each time, so a path of n messages takes
about log2(n) joins.

The template marks each turn:

    <|im_start|>ROLE
    TEXT<|im_end|>

Inside roles and texts every `<|` gets a backslash between its two characters
(one more if there are some already), so no text can end a turn or open one, and
taking one backslash away gives the text back. The loss mask lists where the
assistant's texts stand in the formatted conversation, in code points.

Defined results for odd rows: a null text is empty and a null role an empty
role; a message whose parent is missing begins a tree; repeated rows are
messages of their own; messages that answer each other in a circle have no root
and are left out; an empty table gives no conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billweave.llm.storage import store

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
LINE_IN_ROLE = "<|im_line|>"
LEARNT_ROLE = "assistant"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One conversation as text, and the spans of it that a model learns from."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = TURN_START + escape(role).replace("\n", LINE_IN_ROLE) + "\n"
        body = escape(text)
        if role == LEARNT_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, TURN_END + "\n"]
        at += len(head) + len(body) + len(TURN_END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns = []
    for turn in formatted.split(TURN_END + "\n")[:-1]:
        role, _, text = turn.removeprefix(TURN_START).partition("\n")
        turns.append((unescape(role.replace(LINE_IN_ROLE, "\n")), unescape(text)))
    return turns


def messages_from_turns(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Turn rows (conv_id, turn, role, text) as messages, each answering the row before it."""
    rows = store(
        spark,
        conversations.select(
            F.monotonically_increasing_id().alias("message_id"),
            F.col("conv_id").cast("long"),
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ),
        "messages",
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "message_id")
    links = rows.select("message_id", "conv_id", "turn").select(
        "message_id", F.lag("message_id").over(in_order).alias("parent_id")
    )
    return rows.join(links, "message_id").select(
        "conv_id", "message_id", "parent_id", "role", "text", F.lit(1.0).alias("score")
    )


def reply_paths(spark: SparkSession, messages: DataFrame, branches: int | None) -> DataFrame:
    """Messages of the chosen root-to-leaf paths: leaf_id, message_id, back (steps from the leaf), branch_rank.

    `branches` is how many paths to keep per tree, best average score first; None keeps all.
    """
    nodes = messages.select("message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = nodes.select(F.col("message_id").alias("known_id"))
    replies = nodes.where("parent_id is not null").join(known, F.expr("parent_id = known_id"), "left")
    # First messages stay out of the join, where they would meet under one null key.
    linked = replies.unionByName(nodes.where("parent_id is null"), allowMissingColumns=True)
    # up: the ancestor `2**round` steps above, if any; top, total, size: of the path so far.
    reach = store(
        spark,
        linked.select(
            "message_id",
            F.col("known_id").alias("up"),
            F.col("message_id").alias("top"),
            F.col("score").alias("total"),
            F.lit(1).cast("long").alias("size"),
        ),
        "replies",
    )
    parents = reach.where("up is not null").select(F.col("up").alias("message_id")).distinct()
    count, jumps = reach.count(), []
    while not reach.where("up is not null").isEmpty() and 2 ** len(jumps) <= count:
        # Only messages that haven't reached their root yet go on.
        climbing, arrived = reach.where("up is not null"), reach.where("up is null")
        jumps.append(climbing.select(F.col("message_id").alias("from_id"), "up"))
        above = reach.select(*[F.col(c).alias(f"above_{c}") for c in reach.columns])
        further = climbing.join(above, climbing["up"] == above["above_message_id"]).select(
            "message_id",
            F.col("above_up").alias("up"),
            F.col("above_top").alias("top"),
            (F.col("total") + F.col("above_total")).alias("total"),
            (F.col("size") + F.col("above_size")).alias("size"),
        )
        reach = store(spark, arrived.unionAll(further), "replies")
    # What still points upwards now goes round in a circle.
    leaves = reach.where("up is null").join(parents, "message_id", "left_anti")
    best_first = Window.partitionBy("top").orderBy(F.desc(F.col("total") / F.col("size")), F.desc("size"), "message_id")
    chosen = leaves.withColumn("branch_rank", F.row_number().over(best_first))
    if branches is not None:
        chosen = chosen.where(F.col("branch_rank") <= branches)
    paths = chosen.select(F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("back"), "branch_rank")
    # Every distance is a sum of different powers of two, so each ancestor is added once.
    for power in reversed(range(len(jumps))):
        further = paths.join(jumps[power], paths["message_id"] == jumps[power]["from_id"]).select(
            "leaf_id", F.col("up").alias("message_id"), (F.col("back") + 2**power).alias("back"), "branch_rank"
        )
        paths = store(spark, paths.unionAll(further), "paths")
    return paths


def format_conversations(spark: SparkSession, messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """One formatted conversation per chosen path.

    `messages` has conv_id, message_id (unique), parent_id, role, text and score.
    Returns conv_id, leaf_id, branch_rank, formatted and loss_spans.
    """
    turns = reply_paths(spark, messages, branches).join(messages.select("conv_id", "message_id", "role", "text"), "message_id")
    turn = F.struct((-F.col("back")).alias("place"), "role", "text")
    gathered = turns.groupBy("leaf_id").agg(
        F.first("conv_id").alias("conv_id"), F.first("branch_rank").alias("branch_rank"), F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [
                format_turns([(t["role"] or "", t["text"] or "") for t in turns])
                for turns in (x.as_py() for x in batch.column("turns"))
            ]
            spans = [[{"first": a, "last": b} for a, b in own] for _, own in done]
            yield pa.record_batch(
                {name: batch.column(name) for name in ("conv_id", "leaf_id", "branch_rank")}
                | {
                    "formatted": pa.array([text for text, _ in done], pa.string()),
                    "loss_spans": pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                }
            )

    return gathered.select("conv_id", "leaf_id", "branch_rank", "turns").mapInArrow(
        write,
        "conv_id long, leaf_id long, branch_rank int, formatted string, loss_spans array<struct<first: long, last: long>>",
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """What a trainer reads from formatted conversations, as counts and digests.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed per
    turn), loss_chars and loss_sha256 (all text under the loss mask) and
    formatted_chars.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_spans"))):
                turns = read_turns(text)
                learnt = "".join(unescape(text[s["first"] : s["last"]]) for s in spans)
                said = "".join(f"{role}\n{what}\n" for role, what in turns)
                digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
                rows.append((conv_id, len(turns), digest(said), len(learnt), digest(learnt), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.record_batch({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)})

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )

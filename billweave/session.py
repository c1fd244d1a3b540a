"""Session helpers: the shared work folder and size-checked broadcast joins."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A side of a join is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 2_000_000

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and stored stages.

    It is read from the session. Only a local session without one gets a fresh
    folder of its own, once; a cluster session without one is an error, because
    a machine-local folder is not visible to every executor.
    """
    found = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="billweave-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the shared folder, for one run."""
    return f"{checkpoint_dir(spark)}/billweave/{name}-{uuid.uuid4().hex[:12]}"


def join_small(
    large: DataFrame,
    small: DataFrame,
    on: Column | list[str] | str,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join with `small` broadcast when its row count is proven to be at most `max_rows`.

    The count runs on the small side only. Beyond the bound the join is left to
    the planner, which shuffles both sides (and splits skewed keys under AQE).
    """
    if small.count() <= max_rows:
        return large.join(F.broadcast(small), on, how)
    return large.join(small, on, how)

"""The stage store: stored line items, dimension, rollup, enriched rollup and invoices.

Layout under one root folder (any Hadoop file system URI):

    line_items/tenant=T/period=P/source_file=F/   staged line items of one raw file
    dimension/                                    the account dimension
    dropped_rows/tenant=T/period=P/               how many line items, and what cost, lack a rollup key
    rollup/tenant=T/period=P/                     monthly rollup
    enriched/tenant=T/period=P/                   rollup with account names
    invoices/tenant=T/period=P/                   invoice lines
    manifests/staged_files/                       one row per staged raw file
    manifests/finished_periods/                   one row per (tenant, stage, period)
    manifests/removed_periods/                    months whose earlier records no longer count

Stages are written with dynamic partition overwrite, so a run replaces exactly
the partitions it produces and a retried task or job leaves the same result.
Manifests are appended after the data they describe: a run that stops between
the two simply redoes that work next time. Nothing in a manifest is ever
rewritten: a refresh appends which months' records end, so a run that stops at
any moment leaves the records of all other months as they were.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billweave.functions import month_file, period_from_path, staged_name
from billweave.functions.sql import literal, q
from billweave.plans.shapes import stage_schemas
from billweave.schema import PERIOD, SOURCE_FILE, TENANT
from billweave.session import join_small

STAGED_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("output_name", T.StringType()),
        T.StructField("tenant", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

PERIOD_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("output_name", T.StringType()),
        T.StructField("tenant", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

REMOVED_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("tenant", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("removed_at", T.TimestampType()),
    ]
)

PERIOD_STAGES = ("dropped_rows", "rollup", "enriched", "invoices")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system its URI names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def new_run_id() -> int:
    """A run id that grows with time."""
    return int(time.time() * 1000)


class StageStore:
    """Stored stages and manifests of the billing pipeline under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, T.StructType] = {}

    def schema(self, stage: str) -> T.StructType:
        """The declared schema of a stage."""
        if not self._schemas:
            self._schemas = stage_schemas(self.spark)
        return self._schemas[stage]

    def path(self, stage: str) -> str:
        return f"{self.root}/{stage}"

    # Reading

    def _read(self, stage: str, schema: T.StructType) -> DataFrame:
        """A stored stage or manifest; empty if nothing was written yet."""
        path = self.path(stage)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        if stage.startswith("line_items") or stage in PERIOD_STAGES:
            reader = reader.option("basePath", path)
        return reader.parquet(path)

    def staged_manifest(self) -> DataFrame:
        """Entries of staged files that still count."""
        entries = self._read("manifests/staged_files", STAGED_MANIFEST_SCHEMA)
        keyed = entries.withColumns({PERIOD: period_from_path(F.col(SOURCE_FILE)), "stage": F.lit("line_items")})
        return self._still_counting(keyed).select(*entries.columns)

    def period_manifest(self) -> DataFrame:
        """Entries of finished months that still count."""
        entries = self._read("manifests/finished_periods", PERIOD_MANIFEST_SCHEMA)
        return self._still_counting(entries).select(*entries.columns)

    def _still_counting(self, entries: DataFrame) -> DataFrame:
        """Entries written after the last removal of their tenant, stage and month."""
        if not path_exists(self.spark, self.path("manifests/removed_periods")):
            return entries
        keys = [TENANT, "stage", PERIOD]
        removed = self._read("manifests/removed_periods", REMOVED_MANIFEST_SCHEMA)
        last = removed.groupBy(*keys).agg(F.max("removed_at").alias("removed_at"))
        return join_small(entries, last, keys).where("removed_at IS NULL OR written_at > removed_at")

    def stage(self, name: str) -> DataFrame:
        """A stored stage, with its columns in declared order."""
        schema = self.schema(name)
        return self._read(name, schema).select(*schema.fieldNames())

    def stage_periods(self, name: str, periods: list[tuple[str, str]]) -> DataFrame:
        """A stored stage narrowed to given (tenant, period) pairs.

        The pairs come from a list held by the caller. As a filter on the
        partition columns they limit the scan to their folders.
        """
        pairs = ", ".join(f"({literal(t)}, {literal(p)})" for t, p in periods if t is not None and p is not None)
        return self.stage(name).where(f"({q(TENANT)}, {q(PERIOD)}) IN ({pairs})" if pairs else "false")

    # Writing

    def write_partitions(self, rows: DataFrame, stage: str, keys: list[str], whole: bool = False) -> None:
        """Replace exactly the partitions present in `rows`, or the `whole` stage.

        Rows are rebalanced by the keys: adaptive execution merges small
        partitions and splits one that holds a large share of rows.
        """
        (
            rows.hint("rebalance", *keys)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static" if whole else "dynamic")
            .partitionBy(*keys)
            .parquet(self.path(stage))
        )

    def clear_periods(self, stage: str, periods: list[tuple[str, str]], schema: T.StructType) -> None:
        """Empty the folders of the given periods of a stage, even when nothing replaces them.

        Each period folder is overwritten with an empty result of the stage's
        schema, so Spark's overwrite removes what was there.
        """
        rest = [f for f in schema.fields if f.name not in (TENANT, PERIOD)]
        empty = self.spark.createDataFrame([], T.StructType(rest))
        inner_keys = [SOURCE_FILE] if stage == "line_items" else []
        for tenant, period in periods:
            target = f"{self.path(stage)}/{TENANT}={tenant}/{PERIOD}={period}"
            if path_exists(self.spark, target):
                writer = empty.write.mode("overwrite")
                if inner_keys:
                    writer = writer.partitionBy(*inner_keys)
                writer.parquet(target)

    def write_dimension(self, dimension: DataFrame) -> None:
        dimension.write.mode("overwrite").parquet(self.path("dimension"))

    def record_staged(self, files: DataFrame, run_id: int) -> None:
        """Append staged-file entries for (tenant, source_file) rows."""
        entries = files.select(
            staged_name(F.col(SOURCE_FILE)).alias("output_name"),
            F.col(TENANT),
            F.col(SOURCE_FILE),
            F.lit(run_id).cast("long").alias("run_id"),
            F.current_timestamp().alias("written_at"),
        )
        entries.write.mode("append").parquet(self.path("manifests/staged_files"))

    def record_periods(self, periods: DataFrame, stage: str) -> None:
        """Append finished-period entries for (tenant, period) rows of one stage."""
        entries = periods.select(
            month_file(F.col(PERIOD)).alias("output_name"),
            F.col(TENANT),
            F.lit(stage).alias("stage"),
            F.col(PERIOD),
            F.current_timestamp().alias("written_at"),
        )
        entries.write.mode("append").parquet(self.path("manifests/finished_periods"))

    def forget_periods(self, periods: DataFrame, stages: list[str]) -> None:
        """End all records of the given (tenant, period) rows for these stages, in one append.

        The stage "line_items" stands for the months' staged files.
        """
        ended = periods.select(
            TENANT,
            F.explode(F.array(*[F.lit(s) for s in stages])).alias("stage"),
            PERIOD,
            F.current_timestamp().alias("removed_at"),
        )
        ended.coalesce(1).write.mode("append").parquet(self.path("manifests/removed_periods"))

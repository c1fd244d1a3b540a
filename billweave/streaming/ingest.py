"""Ingest raw report files as they arrive, with Structured Streaming.

Each landing folder holds files of one report layout, laid out as
`<root>/tenant=T/year=Y/month=M/NAME.snappy.parquet`. A file stream per
layout reads new files with that layout's schema; the tenant comes from the
folder and the source file from each row's file path.

Every file is complete when it lands and repeats are removed per file, so no
state is kept across files: each micro-batch is ingested on its own and
written with dynamic partition overwrite by (tenant, period, source_file).
Replaying a batch after a failure rewrites the same partitions. The stream's
checkpoint remembers which files were taken; the staged-files manifest also
stops a file that lands again under the same name from being staged twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from billweave.functions import staged_name
from billweave.operators.ingest import conform_layout, dedup_within_file, finish_line_items
from billweave.plans.store import StageStore, new_run_id
from billweave.schema import FILE_MODIFIED_AT, LINE_ITEM_COLUMNS, PERIOD, SOURCE_FILE, TENANT
from billweave.session import checkpoint_dir


# Files of each landing folder that one micro-batch takes; a backlog is worked off in several.
FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class LandingFolder:
    """A folder of arriving raw report files that share one layout."""

    root: str
    schema: T.StructType
    name: str


def _source_file(path: F.Column) -> F.Column:
    """The report path below the tenant folder: 'year=Y/month=M/NAME'."""
    return F.regexp_extract(path, r"/tenant=[^/]+/(.+)$", 1)


def read_landing(
    spark: SparkSession, folder: LandingFolder, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Streaming raw rows of one landing folder, with tenant, source file and change time."""
    schema = T.StructType([*folder.schema.fields, T.StructField(TENANT, T.StringType())])
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(folder.root)
    return rows.select(
        *[F.col(f.name) for f in folder.schema.fields],
        F.col(TENANT),
        _source_file(F.col("_metadata.file_path")).alias(SOURCE_FILE),
        F.col("_metadata.file_modification_time").alias(FILE_MODIFIED_AT),
    )


def rows_of_new_files(store: StageStore, batch: DataFrame) -> DataFrame:
    """The rows of a micro-batch whose files the store has not recorded yet."""
    named = batch.withColumn("output_name", staged_name(F.col(SOURCE_FILE)))
    done = store.staged_manifest().select(TENANT, "output_name").distinct()
    return named.join(done, [TENANT, "output_name"], "left_anti").drop("output_name")


def stage_batch(store: StageStore, batch: DataFrame) -> None:
    """Ingest one micro-batch of conformed raw rows into the store and record its files."""
    fresh = rows_of_new_files(store, batch)
    files = fresh.select(TENANT, SOURCE_FILE).distinct().checkpoint()
    if files.isEmpty():
        return
    items = finish_line_items(dedup_within_file(fresh)).select(*LINE_ITEM_COLUMNS)
    store.write_partitions(items, "line_items", [TENANT, PERIOD, SOURCE_FILE])
    store.record_staged(files, new_run_id())


def start_line_item_stream(
    spark: SparkSession,
    folders: list[LandingFolder],
    store_root: str,
    checkpoint_location: str,
    available_now: bool = True,
    max_files_per_trigger: int = FILES_PER_BATCH,
    take_batch: Callable[[StageStore, DataFrame], None] = stage_batch,
) -> StreamingQuery:
    """Start one stream over all landing folders, staging line items into the store.

    Each folder is read with its own layout and conformed to the kept columns,
    and the streams are unioned, so one writer owns the store and its manifest.
    With `available_now` the stream takes every file present and stops;
    otherwise it keeps running and takes files as they land. `take_batch` is what
    happens to each micro-batch of conformed rows.
    """
    checkpoint_dir(spark)
    store = StageStore(spark, store_root)
    rows = None
    for folder in folders:
        conformed = conform_layout(read_landing(spark, folder, max_files_per_trigger))
        rows = conformed if rows is None else rows.unionByName(conformed)
    writer = rows.writeStream.foreachBatch(lambda batch, _id: take_batch(store, batch)).option(
        "checkpointLocation", checkpoint_location
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def staged_line_items(spark: SparkSession, store_root: str) -> DataFrame | None:
    """Line items staged so far, in the ingest column order."""
    rows = StageStore(spark, store_root).stage("line_items")
    if rows is None:
        return None
    return rows.select(*LINE_ITEM_COLUMNS)

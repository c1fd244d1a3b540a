"""Reading raw report files in place from a folder tree, whatever their layouts.

Files sit at `<root>/[tenant=T/]year=Y/month=M/NAME.snappy.parquet` on any
Hadoop file system. One Parquet scan needs one schema, and report layouts
disagree (an account id is an integer in old files and text in new ones), so
the reader

1. lists the files with a distributed listing that reads no content,
2. reads each file's footer in a Spark task and derives its layout (the
   names and types of its columns),
3. scans each layout's files once, with that layout's schema.

A month folder whose files share a layout is read as a folder; files are named
one by one only where layouts mix. The plan grows with the number of layouts. Each row carries its
tenant, its report path below the tenant folder and its file's change time,
the same columns the stored raw tables have.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billweave.functions import period_from_path, staged_name
from billweave.schema import FILE_MODIFIED_AT, PERIOD, SOURCE_FILE, TENANT

# The report path below the tenant folder.
_REPORT_PATH = r"(year=\d+/month=\d+/[^/]+)$"
_TENANT_DIR = r"/tenant=([^/]+)/"


def list_tree_files(spark: SparkSession, root: str) -> DataFrame:
    """Every Parquet file below `root` with its size and change time; no content is read."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(root)
        .select("path", "modificationTime", "length")
    )


# The session's settings for S3 object storage, and what pyarrow calls them.
S3_SETTINGS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
}


def s3_options(spark: SparkSession) -> dict[str, str]:
    """Connection settings of S3 storage as the session has them; those not set are left out."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = {name: conf.get(key) for key, name in S3_SETTINGS.items()}
    return {name: value for name, value in found.items() if value}


def arrow_location(path: str, s3: dict[str, str]) -> tuple[pafs.FileSystem, str]:
    """The pyarrow file system of a path as Spark lists it, and the path within it."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:") :].lstrip("/")
    scheme, _, inner = path.partition("://")
    if scheme in ("s3", "s3a", "s3n"):
        return pafs.S3FileSystem(**s3), inner
    return pafs.FileSystem.from_uri(path)


def file_layouts(files: DataFrame, s3: dict[str, str]) -> DataFrame:
    """(path, layout) for each listed file; footers are read in parallel tasks."""

    def read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            signatures = []
            for path in batch["path"]:
                fs, inner = arrow_location(path, s3)
                signatures.append(";".join(f"{f.name}:{f.type}" for f in pq.read_schema(inner, filesystem=fs)))
            yield pd.DataFrame({"path": batch["path"], "layout": signatures})

    return files.select("path").mapInPandas(read_footers, "path string, layout string")


def layout_places(listed: DataFrame, layouts: DataFrame) -> dict[str, list[str]]:
    """Where each layout's files are: month folders that hold nothing else, and single files of the others."""
    folder = F.regexp_extract("path", r"^(.*)/", 1).alias("folder")
    in_folder = listed.groupBy(folder).agg(F.count(F.lit(1)).alias("files"))
    alike = layouts.groupBy(folder, "layout").agg(F.collect_list("path").alias("paths"))
    whole = F.size("paths") == F.col("files")
    rows = alike.join(in_folder, "folder").select(
        "layout", F.explode(F.when(whole, F.array("folder")).otherwise(F.col("paths"))).alias("place")
    )
    places: dict[str, list[str]] = {}
    for row in rows.collect():
        places.setdefault(row["layout"], []).append(row["place"])
    return places


def tree_files(spark: SparkSession, root: str, tenant: str | None = None) -> DataFrame:
    """The raw files of a tree as an incremental run lists them, from the listing alone.

    Columns: tenant, source_file, period, output_name (the staged name),
    file_modified_at and path.
    """
    listed = list_tree_files(spark, root)
    path = F.col("path")
    found = F.regexp_extract(path, _TENANT_DIR, 1)
    source = F.regexp_extract(path, _REPORT_PATH, 1)
    return listed.select(
        F.when(found != "", found).otherwise(F.lit(tenant)).alias(TENANT),
        source.alias(SOURCE_FILE),
        period_from_path(source).alias(PERIOD),
        staged_name(source).alias("output_name"),
        F.col("modificationTime").alias(FILE_MODIFIED_AT),
        path,
    )


def read_report_tree(
    spark: SparkSession, root: str, tenant: str | None = None, only: DataFrame | None = None
) -> list[DataFrame]:
    """One DataFrame of raw rows per report layout found below `root`.

    The tenant comes from a `tenant=` folder in the path, or from `tenant`
    when the tree belongs to one tenant. With `only` (a column `path`), just
    those files are opened.
    """
    listed = files = list_tree_files(spark, root)
    if only is not None:
        files = files.join(only.select("path").distinct(), "path", "left_semi")
    places = layout_places(listed, file_layouts(files, s3_options(spark)))
    out = []
    for paths in places.values():
        reader = spark.read.option("pathGlobFilter", "*.parquet")
        schema = reader.parquet(paths[0]).schema
        rows = reader.schema(schema).parquet(*paths)
        path = F.col("_metadata.file_path")
        found = F.regexp_extract(path, _TENANT_DIR, 1)
        tenant_col = F.when(found != "", found).otherwise(F.lit(tenant))
        out.append(
            rows.select(
                *[F.col(f.name) for f in schema.fields if f.name not in (TENANT, SOURCE_FILE, FILE_MODIFIED_AT)],
                tenant_col.alias(TENANT),
                F.regexp_extract(path, _REPORT_PATH, 1).alias(SOURCE_FILE),
                F.col("_metadata.file_modification_time").alias(FILE_MODIFIED_AT),
            )
        )
    return out

"""Intermediate tables in the shared work folder, where a lost executor takes nothing with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billweave.session import new_work_dir


def store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as a Parquet table below the shared folder and read it from there."""
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

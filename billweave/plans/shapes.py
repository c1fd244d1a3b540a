"""The schema of every stored stage, taken from the steps that fill it."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from billweave.operators.accounts import enrich_accounts, prepare_accounts
from billweave.operators.ingest import ingest_line_items
from billweave.operators.invoices import invoice_lines
from billweave.operators.rollup import dropped_key_rows, monthly_rollup
from billweave.schema import CURRENT_TABLE_SCHEMA


def stage_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """Schema by stage, partition columns included; nothing runs for it.

    A declared schema lets a stage without rows be read, and keeps tenant names
    that look like numbers as they are.
    """
    items = ingest_line_items([spark.createDataFrame([], CURRENT_TABLE_SCHEMA)])
    dimension = prepare_accounts(spark.createDataFrame([], "account_id long, name string"))
    rollup = monthly_rollup(items)
    enriched = enrich_accounts(rollup, dimension, 0)
    stages = {
        "line_items": items,
        "dimension": dimension,
        "dropped_rows": dropped_key_rows(items),
        "rollup": rollup,
        "enriched": enriched,
        "invoices": invoice_lines(enriched),
    }
    return {
        name: T.StructType([T.StructField(f.name, f.dataType, True) for f in rows.schema.fields])
        for name, rows in stages.items()
    }

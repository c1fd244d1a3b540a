"""Builders of small raw report tables for tests.

Every value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from billweave.schema import RAW_REPORT_SCHEMA

UTC = dt.timezone.utc

BASE = {
    "identity_line_item_id": "a",
    "identity_time_interval": "2022-10-01T00:00:00Z/2022-11-01T00:00:00Z",
    "bill_invoice_id": "100",
    "bill_billing_entity": "Cloud",
    "bill_invoicing_entity": "Cloud Services LLC",
    "line_item_legal_entity": "Cloud Services LLC",
    "bill_payer_account_id": "000000000900",
    "line_item_usage_account_id": "42",
    "line_item_line_item_type": "Usage",
    "bill_billing_period_start_date": dt.datetime(2022, 10, 1, tzinfo=UTC),
    "bill_billing_period_end_date": dt.datetime(2022, 11, 1, tzinfo=UTC),
    "line_item_usage_start_date": dt.datetime(2022, 10, 5, tzinfo=UTC),
    "line_item_usage_end_date": dt.datetime(2022, 10, 6, tzinfo=UTC),
    "line_item_usage_amount": 1.0,
    "line_item_product_code": "compute",
    "product_product_name": "Compute",
    "line_item_usage_type": "hours",
    "line_item_operation": "Run",
    "line_item_line_item_description": "made-up usage",
    "line_item_resource_id": None,
    "product_instance_type": None,
    "pricing_unit": "Hrs",
    "product_from_location_type": "Region",
    "product_from_region_code": "test-1",
    "line_item_tax_type": None,
    "line_item_currency_code": "USD",
    "line_item_unblended_cost": 0.0,
    "line_item_blended_cost": 0.0,
    "discount_spp_discount": 0.0,
    "discount_total_discount": 0.0,
    "resource_tags_user_team": None,
    "tenant": "acme",
    "source_file": "year=2022/month=10/CUR-00001.snappy.parquet",
    "file_modified_at": dt.datetime(2022, 11, 2, tzinfo=UTC),
}

RAW_SCHEMA = (
    ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_REPORT_SCHEMA.fields)
    + ", tenant string, source_file string, file_modified_at timestamp"
)

FILE_1 = "year=2022/month=10/CUR-00001.snappy.parquet"
FILE_2 = "year=2022/month=10/CUR-00002.snappy.parquet"


def raw_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A current-layout raw table: each dict overrides the base row."""
    cols = [f.name for f in RAW_REPORT_SCHEMA.fields] + ["tenant", "source_file", "file_modified_at"]
    data = [tuple({**BASE, **r}[c] for c in cols) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def legacy_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """An old-layout raw table: four columns fewer and integer account ids."""
    absent = {"bill_invoicing_entity", "product_from_region_code", "discount_spp_discount", "discount_total_discount"}
    full = raw_rows(spark, rows)
    keep = [c for c in full.columns if c not in absent]
    out = full.select(*keep)
    for c in ("bill_payer_account_id", "line_item_usage_account_id"):
        out = out.withColumn(c, out[c].cast("long"))
    return out.select(*keep)


def accounts(spark: SparkSession, pairs: list[tuple[int, str | None]]) -> DataFrame:
    return spark.createDataFrame(pairs, "account_id bigint, name string")

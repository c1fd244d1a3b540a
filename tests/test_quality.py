"""Data-quality checks: expectations, profiles as rule suites, and reconciliation."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from billweave import jobs
from billweave.operators.quality import (
    expect_between,
    expect_not_null,
    profile_table,
    reconcile_tables,
    validate_against_profile,
)
from billweave.sources.tables import load_approved_lines


@pytest.fixture(scope="module")
def approved(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "approved_invoice_lines.parquet"))


def suite_dict(suite):
    return {(r["column_name"], r["metric"]): (r["value"], r["text_value"]) for r in suite.collect()}


def test_profile_matches_exact_pandas_figures(approved):
    suite = suite_dict(profile_table(approved))
    pdf = approved.toPandas()
    n = len(pdf)
    assert suite[("*", "row_count")][0] == n
    for c in ["charges", "tax", "total"]:
        s = pdf[c]
        assert suite[(c, "min")][0] == pytest.approx(s.min())
        assert suite[(c, "max")][0] == pytest.approx(s.max())
        assert suite[(c, "mean")][0] == pytest.approx(s.mean())
        assert suite[(c, "stddev")][0] == pytest.approx(s.std())
        assert suite[(c, "distinct_count")][0] == s.nunique()
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            value = suite[(c, name)][0]
            tolerance = max(1, 0.01 * n) + 1
            assert (s < value).sum() - tolerance <= q * n <= (s <= value).sum() + tolerance
    name_col = pdf["usage_account_name"]
    assert suite[("usage_account_name", "null_fraction")][0] == pytest.approx(name_col.isna().mean())
    assert suite[("usage_account_name", "max_length")][0] == name_col.dropna().str.len().max()
    payers = sorted(pdf["bill_payer_account_id"].dropna().unique())
    assert suite[("bill_payer_account_id", "value_set")][1] == "|".join(payers)
    starts = sorted(pd.to_datetime(pdf["bill_billing_period_start_date"], utc=True).unique())
    assert suite[("bill_billing_period_start_date", "value_set")][1].split("|") == [
        t.strftime("%Y-%m-%d %H:%M:%S") for t in starts
    ]
    assert suite[("bill_billing_period_start_date", "min")][0] == starts[0].timestamp()


def test_validation_passes_on_the_profiled_table_and_fails_on_corrupted_rows(spark, approved):
    suite = profile_table(approved)
    clean = {(r["column_name"], r["rule"]): r for r in validate_against_profile(approved, suite).collect()}
    assert clean[("*", "all")]["success"] is True
    # Made-up corruption: one amount far out of range, one payer not in the set, one missing invoice id.
    bad_row = approved.limit(1).select(
        F.lit(None).cast("string").alias("bill_invoice_id"),
        F.lit("000000000001").alias("bill_payer_account_id"),
        *[c for c in approved.columns if c not in ("bill_invoice_id", "bill_payer_account_id", "total")],
        F.lit(1e12).alias("total"),
    )
    corrupted = approved.unionByName(bad_row)
    results = {(r["column_name"], r["rule"]): r for r in validate_against_profile(corrupted, suite).collect()}
    assert results[("total", "between")]["unexpected_rows"] == 1
    assert results[("bill_payer_account_id", "in_set")]["unexpected_rows"] == 1
    if ("bill_invoice_id", "not_null") in results:
        assert results[("bill_invoice_id", "not_null")]["success"] is False
    assert results[("*", "all")]["success"] is False


def test_reconciliation_lists_each_surplus_copy(spark, approved):
    typed = load_approved_lines(approved)
    same = reconcile_tables(typed, typed)
    assert same.equal()
    changed = typed.limit(1).withColumn("total", F.col("total") + F.lit(1).cast("decimal(28,10)"))
    actual = typed.unionByName(typed.limit(1)).unionByName(changed)
    diff = reconcile_tables(actual, typed)
    sides = sorted(r["side"] for r in diff.differences.collect())
    assert sides == ["unexpected", "unexpected"]
    assert not diff.equal()


def test_expectations(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "cur_lines.parquet"))
    got = {r["column_name"]: r for r in expect_not_null(raw, ["tenant", "line_item_usage_amount"]).collect()}
    assert got["tenant"]["success"] is True
    nan_or_null = raw.where(F.col("line_item_usage_amount").isNull() | F.isnan("line_item_usage_amount")).count()
    assert got["line_item_usage_amount"]["null_rows"] == nan_or_null
    legacy = spark.read.parquet(os.path.join(sf001, "cur_lines_legacy.parquet"))
    row = expect_between(raw, legacy, "line_item_usage_amount").first()
    usable = raw.where(~F.isnan("line_item_usage_amount") & F.col("line_item_usage_amount").isNotNull())
    outside = usable.where(
        (F.col("line_item_usage_amount") < row["low"]) | (F.col("line_item_usage_amount") > row["high"])
    ).count()
    assert row["checked_rows"] == usable.count()
    assert row["outside_rows"] == outside
    assert row["success"] is (outside == 0)


def test_validate_job_checks_computed_lines(spark, sf001):
    results = jobs.validate_against_profile(spark, sf001)
    overall = results.where(F.col("rule") == "all").first()
    failed = results.where((F.col("rule") != "all") & ~F.col("success")).count()
    assert overall["unexpected_rows"] == failed


def test_a_value_with_a_bar_fits_its_own_profile(spark):
    from billweave.operators.quality import profile_table, validate_against_profile

    rows = spark.createDataFrame([("a|b",), ("c\\",), ("",)], "name string")
    assert all(r["success"] for r in validate_against_profile(rows, profile_table(rows)).collect())

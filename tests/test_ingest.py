"""Ingest of raw report rows: layouts, defaults, repeats, padding, money and months."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from billweave.functions import pad_account_id, period_from_path, period_from_staged_name, staged_name
from billweave.operators.ingest import conform_layout, dedup_within_file, duplicate_line_items, ingest_counts, ingest_line_items
from billweave.schema import LINE_ITEM_COLUMNS
from billweave.sources.reports import scan_raw_reports

from rows import FILE_1, FILE_2, legacy_rows, raw_rows


def test_both_layouts_conform(spark):
    new = raw_rows(spark, [{"identity_line_item_id": "n1"}])
    old = legacy_rows(spark, [{"identity_line_item_id": "o1", "bill_payer_account_id": "7"}])
    items = ingest_line_items([new, old])
    assert items.columns == LINE_ITEM_COLUMNS
    got = {r["identity_line_item_id"]: r for r in items.collect()}
    assert got["o1"]["bill_invoicing_entity"] == "missing"
    assert got["o1"]["product_from_region_code"] == "missing"
    assert got["o1"]["discount_spp_discount"] == Decimal(0)
    assert got["o1"]["bill_payer_account_id"] == "000000000007"
    assert got["n1"]["bill_invoicing_entity"] == "Cloud Services LLC"


def test_absent_cost_is_an_error(spark):
    new = raw_rows(spark, [{}]).drop("line_item_unblended_cost")
    with pytest.raises(ValueError):
        conform_layout(new)


def test_repeats_removed_per_file_only(spark):
    row = {"identity_line_item_id": "x", "line_item_unblended_cost": 1.5}
    raw = raw_rows(spark, [row, row, {**row, "source_file": FILE_2}, {**row, "line_item_blended_cost": 9.0}])
    items = ingest_line_items([raw])
    # The copy in another file stays; a row differing only in a dropped column collapses.
    assert items.count() == 2
    counts = {r["source_file"]: (r["raw_rows"], r["kept_rows"], r["duplicates_dropped"]) for r in ingest_counts([raw]).collect()}
    assert counts[FILE_1] == (3, 1, 2)
    assert counts[FILE_2] == (1, 1, 0)


def test_equal_zeros_nans_and_nulls_are_repeats(spark):
    # Made-up costs: zeros of either sign are equal, and so are two NaN or two nulls.
    costs = [0.0, -0.0, math.nan, math.nan, None, None, 1.0]
    rows = conform_layout(raw_rows(spark, [{"line_item_unblended_cost": c} for c in costs]))
    single = dedup_within_file(rows)
    found = [r["line_item_unblended_cost"] for r in single.collect()]
    assert single.columns == rows.columns
    assert sorted(map(str, found)) == ["0.0", "1.0", "None", "nan"]


def test_padding_never_truncates_and_marks_missing(spark):
    df = spark.createDataFrame([("42",), ("1234567890123",), (None,)], "i string")
    got = [r[0] for r in df.select(pad_account_id(F.col("i"))).collect()]
    assert got == ["000000000042", "1234567890123", "00000missing"]


def test_nan_money_becomes_null_and_nulls_stay(spark):
    raw = raw_rows(
        spark,
        [{"discount_total_discount": float("nan"), "line_item_usage_amount": float("nan"), "line_item_tax_type": None}],
    )
    r = ingest_line_items([raw]).first()
    assert r["discount_total_discount"] is None
    assert math.isnan(r["line_item_usage_amount"])
    assert r["line_item_tax_type"] is None


def test_month_comes_from_the_path(spark):
    # Made-up row whose dates lie in another month than its file.
    raw = raw_rows(spark, [{"source_file": "year=2023/month=1/CUR-00002.snappy.parquet"}])
    assert ingest_line_items([raw]).first()["period"] == "2023_01"


def test_path_and_name_functions(spark):
    df = spark.createDataFrame(
        [("year=2022/month=10/CUR-00001.snappy.parquet",), ("year=2023/month=1/CUR-00002.snappy.parquet",)], "p string"
    )
    got = df.select(period_from_path(F.col("p")), staged_name(F.col("p"))).collect()
    assert [tuple(r) for r in got] == [("2022_10", "2022_10_CUR-00001.csv"), ("2023_01", "2023_01_CUR-00002.csv")]
    names = spark.createDataFrame([("2021_04_map-migrated-report-00001.csv",)], "n string")
    assert names.select(period_from_staged_name(F.col("n"))).first()[0] == "2021_04"
    bad = spark.createDataFrame([("2021_04_report_7.csv",)], "n string")
    with pytest.raises(Exception):
        bad.select(period_from_staged_name(F.col("n"))).collect()


def test_scan_keeps_everything(spark):
    new = raw_rows(spark, [{"identity_line_item_id": "n"}, {"identity_line_item_id": "n"}])
    old = legacy_rows(spark, [{"identity_line_item_id": "o", "bill_payer_account_id": "000000000123"}])
    rows = scan_raw_reports([new, old])
    assert rows.count() == 3
    o = rows.where(F.col("identity_line_item_id") == "o").first()
    assert o["bill_payer_account_id"] == "123"
    assert o["bill_invoicing_entity"] is None
    assert o["period"] == "2022_10"


def test_every_copy_of_a_repeated_row(spark):
    row = {"identity_line_item_id": "d", "line_item_usage_amount": float("nan")}
    raw = raw_rows(spark, [row, row, row, {"identity_line_item_id": "u"}])
    out = duplicate_line_items(raw)
    assert out.count() == 3
    assert {r["copies"] for r in out.collect()} == {3}


def test_usage_outside_period_leaves_out_rows_with_a_missing_date(spark):
    import datetime as dt

    from billweave.operators.reports import usage_outside_period
    from rows import UTC

    late_end = {"line_item_usage_end_date": dt.datetime(2022, 11, 5, tzinfo=UTC)}
    raw = raw_rows(
        spark,
        [
            {"identity_line_item_id": "in"},
            {"identity_line_item_id": "out", **late_end},
            # Made-up row with a missing usage start and a late end: left out.
            {"identity_line_item_id": "gap", "line_item_usage_start_date": None, **late_end},
        ],
    )
    got = usage_outside_period(ingest_line_items([raw])).collect()
    assert [(r["line_item_line_item_type"], r["rows"]) for r in got] == [("Usage", 1)]


def test_copies_beyond_one_chunk_are_all_listed(spark, monkeypatch):
    from billweave.operators import ingest as ingest_module

    monkeypatch.setattr(ingest_module, "COPY_CHUNK", 3)
    row = {"identity_line_item_id": "hot"}
    raw = raw_rows(spark, [row] * 8 + [{"identity_line_item_id": "pair"}] * 2)
    out = duplicate_line_items(raw)
    got = sorted((r["identity_line_item_id"], r["copies"]) for r in out.collect())
    assert got == [("hot", 8)] * 8 + [("pair", 2)] * 2

"""Chargeback, export comparison, trends and audits on hand-worked rows, and the laws they keep.

Every value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from billweave import jobs
from billweave.operators import accounts as acc
from billweave.operators import audit, chargeback, drivers, export, trends
from billweave.operators.ingest import ingest_line_items
from billweave.operators.rollup import keyed_sums
from billweave.schema import COST, KEPT_COLUMNS, TEAM_TAG, TENANT

from sqlcheck import duck
from rows import FILE_1, FILE_2, UTC, accounts, legacy_rows, raw_rows

EXPORT = (
    "invoice_id string, billing_period_start timestamp, record_type string, payer_account_id string, payer_account_name string, "
    "linked_account_id string, linked_account_name string, product_name string, currency_code string, total_cost double"
)


def line(item_id, cost, **other):
    return {"identity_line_item_id": str(item_id), COST: cost, **other}


def export_row(month, linked_id, name, cost=1.0, product="Compute", kind="LinkedLineItem", payer=(None, None), currency="USD"):
    return ("1", dt.datetime(2022, month, 1, tzinfo=UTC), kind, *payer, linked_id, name, product, currency, cost)


def test_kept_columns_are_a_setting(spark):
    rows = [line(1, 1.0, resource_tags_user_team="a"), line(1, 1.0, resource_tags_user_team="b"), line(1, 1.0, resource_tags_user_team="b")]
    layouts = [raw_rows(spark, rows), legacy_rows(spark, rows[:1])]
    assert ingest_line_items(layouts).count() == 2
    tagged = ingest_line_items(layouts, [*KEPT_COLUMNS, TEAM_TAG])
    assert tagged.count() == 3 and tagged.columns[-1] == TEAM_TAG
    absent = ingest_line_items([layouts[1]], [*KEPT_COLUMNS, "resource_tags_user_project"]).first()
    assert absent["resource_tags_user_project"] == "missing"
    with pytest.raises(ValueError, match="kept columns lack"):
        ingest_line_items(layouts, ["identity_line_item_id"])


def test_untagged_cost_is_shared_by_weight(spark):
    rows = [
        line(1, 30.0, resource_tags_user_team="a"), line(2, -5.0, resource_tags_user_team="a"), line(3, 10.0, resource_tags_user_team="b"),
        line(4, 8.0), line(5, None, resource_tags_user_team=""),
        # Another account has only a credit tagged, so nobody can share its untagged cost.
        line(6, -1.0, resource_tags_user_team="a", line_item_usage_account_id="7"), line(7, 2.0, line_item_usage_account_id="7"),
    ]
    items = ingest_line_items([raw_rows(spark, rows)], [*KEPT_COLUMNS, TEAM_TAG])
    found = {(r["line_item_usage_account_id"][-2:], r["team"], float(r["tagged_cost"]), r["untagged_share"]) for r in chargeback.team_chargeback(items).collect()}
    assert found == {("42", "a", 25.0, 6.0), ("42", "b", 10.0, 2.0), ("07", "a", -1.0, 0.0), ("07", None, 0.0, 2.0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shares_add_up_to_all_cost(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    keys = chargeback.SHARED_WITHIN
    items = jobs.ingest_line_items(spark, path, [*KEPT_COLUMNS, TEAM_TAG]).groupBy(*keys).agg(F.coalesce(F.sum(COST), F.lit(0)).cast("double").alias("cost"))
    parts = jobs.team_chargeback(spark, path).groupBy(*keys).agg((F.sum("tagged_cost").cast("double") + F.sum("untagged_share")).alias("parts"))
    both = items.join(parts, keys, "full").toPandas()
    assert len(both) > 100 and both["cost"].notna().all() and (both["cost"] - both["parts"]).abs().max() < 1e-6


def test_a_name_that_returns_starts_a_new_row(spark):
    rows = [
        export_row(1, "5", "old"), export_row(1, "5", "old"), export_row(2, "5", "old"), export_row(4, "5", "new"), export_row(4, "5", "zoo"),
        export_row(6, "000000000005", "old"), export_row(3, None, "nobody"), export_row(3, "5", ""), export_row(9, "5", None),
        export_row(1, "8", "linked", payer=("9", "payer"), kind="PayerLineItem"), export_row(2, None, None, payer=("9", "payer")),
    ]
    found = {(r["account_id"], r["name"], r["valid_from"].month, r["valid_to"] and r["valid_to"].month)
             for r in export.account_name_history(spark.createDataFrame(rows, EXPORT)).collect()}
    assert found == {
        ("000000000005", "old", 1, 4), ("000000000005", "new", 4, 6), ("000000000005", "old", 6, None),
        ("000000000008", "linked", 1, None), ("000000000009", "payer", 1, None),
    }


def test_export_and_reports_are_matched_with_nulls(spark):
    exported = spark.createDataFrame(
        [
            export_row(10, "42", "n", 3.004), export_row(10, "42", "n", 3.004), export_row(10, "42", "n", float("nan"), product=None),
            export_row(10, None, None, 5.0), export_row(10, "42", "n", 9.0, kind="InvoiceTotal"), export_row(11, "42", "n", None),
        ], EXPORT)
    rows = [line(1, 1.0), line(2, 2.0), line(3, 4.0, product_product_name=None), line(4, 1.0, line_item_currency_code="EUR"),
            line(5, 1.0, source_file="year=2022/month=9/CUR-00001.snappy.parquet")]
    found = {
        (r["period"], r["account_id"], r["product_name"], r["currency_code"]): (r["export_cost"], r["report_cost"], r["difference"], r["status"])
        for r in export.reconcile_billing_export(ingest_line_items([raw_rows(spark, rows)]), exported).collect()
    }
    account, d = "000000000042", Decimal
    assert found == {
        ("2022_10", account, "Compute", "USD"): (d("3.004"), d(3), d("-0.004"), "equal"),
        ("2022_10", account, None, "USD"): (d(0), d(4), d(4), "different"),
        ("2022_10", None, "Compute", "USD"): (d(5), None, d(-5), "only_export"),
        ("2022_10", account, "Compute", "EUR"): (None, d(1), d(1), "only_report"),
        ("2022_11", account, "Compute", "USD"): (d(0), None, d(0), "only_export"),
    }


def test_spikes_need_full_history_and_more_than_the_ratio(spark):
    start = dt.datetime(2022, 1, 1, tzinfo=UTC)

    def usage(item_id, day, cost, hours=24, **other):
        begin = start + dt.timedelta(days=day)
        return line(item_id, cost, line_item_usage_start_date=begin, line_item_usage_end_date=begin + dt.timedelta(hours=hours), **other)

    rows = [
        usage(1, 0, 28.0), usage(2, 27, 504.0), usage(3, 28, 56.0),
        # Only day 27 (504) and day 28 (56) lie within the 28 days before day 55: an average of 20.
        usage(4, 55, 60.0), usage(5, 56, 7.0), usage(6, 56, 900.0, hours=25), usage(7, 56, 900.0, line_item_line_item_type="Fee"),
        usage(8, 85, 1.0), usage(9, 120, 1.0),
    ]
    found = trends.daily_cost_spikes(ingest_line_items([raw_rows(spark, rows)])).collect()
    assert found == []
    more = trends.daily_cost_spikes(ingest_line_items([raw_rows(spark, [*rows, usage(10, 55, 0.01)])])).collect()
    assert [((r["usage_date"] - start.date()).days, float(r["cost"]), r["average_cost"]) for r in more] == [(55, 60.01, 20.0)]


def month_file(month):
    return f"year=2022/month={month}/CUR-00001.snappy.parquet"


def test_forecast_keeps_constant_cost_and_never_sees_the_last_month(spark):
    def forecast(last):
        rows = [line(m, 50.0, source_file=month_file(m)) for m in range(1, 13)]
        rows += [line(100 + m, float(m * m), source_file=month_file(m), line_item_usage_account_id="7") for m in (2, 3, 7, 11)]
        rows += [line(200, last, source_file=month_file(12), line_item_usage_account_id="7"), line(201, last, source_file=month_file(12), line_item_usage_account_id="8")]
        found = trends.forecast_account_cost(ingest_line_items([raw_rows(spark, rows)])).collect()
        assert {r["forecast_period"] for r in found} == {"2023_01"}
        return {r["line_item_usage_account_id"][-2:]: r for r in found}

    low, high = forecast(1.0), forecast(900.0)
    assert low["42"]["forecast"] == pytest.approx(50) and high["42"]["forecast"] == pytest.approx(50) == high["42"]["backtest"]
    assert {k: r["backtest"] for k, r in low.items()} == {k: r["backtest"] for k, r in high.items()}
    assert high["08"]["backtest"] == 0 and high["08"]["forecast"] == 900 and high["07"]["last_cost"] == 900


def test_copies_in_sibling_files_are_priced(spark):
    rows = [
        line(1, 2.0, discount_spp_discount=-0.5, source_file=f) for f in (FILE_1, FILE_1, FILE_2, month_file(10))
    ] + [line(2, None, source_file=f, bill_invoice_id=None) for f in (FILE_1, FILE_2)] + [line(3, 9.0)]
    found = {r["bill_invoice_id"]: r for r in audit.double_counted_cost(ingest_line_items([raw_rows(spark, rows)])).collect()}
    # FILE_1 and month_file(10) are one path.
    assert month_file(10) == FILE_1 and set(found) == {"100", None}
    assert tuple(found["100"])[5:] == (1, Decimal(2), Decimal("-0.5"), [FILE_1, FILE_2])
    assert tuple(found[None])[5:] == (1, Decimal(0), Decimal(0), [FILE_1, FILE_2])


def test_bridge_parts_hold_every_line_item(spark):
    kinds = {"Usage": 1.0, "Fee": 2.0, "Credit": -4.0, "Tax": 8.0, "Refund": 16.0, "RIFee": 32.0}
    rows = [line(k, cost, line_item_line_item_type=k, discount_spp_discount=-0.25) for k, cost in kinds.items()]
    rows += [line("lost", 64.0, bill_invoice_id="NA"), line("unnamed", 128.0, line_item_usage_account_id="77")]
    keyed = keyed_sums(ingest_line_items([raw_rows(spark, rows)]))
    names = acc.prepare_accounts(accounts(spark, [(42, "shop"), (77, "NA")]))
    found = audit.invoice_bridge(keyed, names).first().asDict()
    del found[TENANT], found["period"]
    assert {k: float(v) for k, v in found.items()} == {
        "line_item_cost": 247.0, "missing_key_cost": 64.0, "unnamed_account_cost": 128.0, "charges": 3.0, "credits": -4.0, "tax": 8.0,
        "refunds": 16.0, "other_cost": 32.0, "discount_spp": -0.25, "invoiced_total": 6.75,
    }
    with pytest.raises(acc.AccountNameConflict):
        audit.invoice_bridge(keyed, acc.prepare_accounts(accounts(spark, [(42, "shop"), (42, "store")])))


def test_changes_are_split_into_their_drivers(spark):
    def usage(item_id, month, cost, amount, kind, **other):
        return line(item_id, cost, line_item_usage_amount=amount, line_item_usage_type=kind, source_file=month_file(month), **other)

    rows = [
        usage(1, 1, 10.0, 5.0, "hours"), usage(2, 2, 24.0, 8.0, "hours"), usage(3, 1, 3.0, 1.0, "gone"), usage(4, 2, 7.0, 1.0, "fresh"),
        usage(5, 1, 1.0, None, "flat"), usage(6, 2, 1.5, float("nan"), "flat"), usage(7, 4, 2.0, 1.0, "hours"),
    ]
    found = {r["period"]: [float(x) for x in r[5:]] for r in drivers.cost_change_drivers(ingest_line_items([raw_rows(spark, rows)])).collect()}
    # previous, cost, new, ended, quantity, price, other; March has no rows of its own.
    assert found == {
        "2022_02": [14.0, 32.5, 7.0, -3.0, 6.0, 8.0, 0.5],
        "2022_03": [32.5, 0.0, 0.0, -32.5, 0.0, 0.0, 0.0],
        "2022_04": [0.0, 2.0, 2.0, 0.0, 0.0, 0.0, 0.0],
    }


def test_cost_falls_on_the_days_it_covers(spark):
    def at(day, hour=0, month=10):
        return dt.datetime(2022, month, day, hour, tzinfo=UTC)

    rows = [
        line(1, 24.0, line_item_usage_start_date=at(30, 12), line_item_usage_end_date=at(1, 12, month=11)),
        line(2, 5.0, line_item_usage_start_date=at(30), line_item_usage_end_date=at(30)),
        line(3, None, line_item_usage_start_date=at(3), line_item_usage_end_date=at(4)),
    ]
    found = {(r["usage_date"].month, r["usage_date"].day): (r["cost"], r["other_month_cost"])
             for r in drivers.daily_accrued_cost(ingest_line_items([raw_rows(spark, rows)])).collect()}
    assert found == {(10, 30): (11.0, 0.0), (10, 31): (12.0, 0.0), (11, 1): (6.0, 6.0), (10, 3): (0.0, 0.0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accrued_cost_matches_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    keys = [*drivers.GROUP, "usage_date"]
    ours, sql = jobs.daily_accrued_cost(spark, path).toPandas(), duck(path, drivers.DAILY_ACCRUED_COST_SQL)
    both = ours.merge((sql.read_all() if hasattr(sql, "read_all") else sql).to_pandas(), on=keys, how="outer", suffixes=("", "_sql"))
    assert len(both) == len(ours) > 1000
    for c in ("cost", "other_month_cost"):
        assert (both[c] - both[f"{c}_sql"]).abs().max() < 1e-6


def test_complete_lines_lose_no_charge(spark, sf001):
    complete, usual = jobs.complete_invoice_lines(spark, sf001), jobs.invoice_lines(spark, sf001)
    charged = jobs.lines_by_item_types(spark, sf001, ["Usage", "Fee"]).agg(F.sum(COST)).first()[0]
    assert complete.agg(F.sum("charges")).first()[0] == charged
    assert usual.exceptAll(complete).count() == 0 and complete.count() > usual.count()


def test_staged_jobs_run_without_a_preset_checkpoint_folder(sf0001):
    script = (
        "import sys; from pyspark.sql import SparkSession; from billweave import jobs\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "for name in ('run_summary', 'invoice_cross_check', 'invoice_bridge', 'forecast_account_cost'):\n"
        "    assert getattr(jobs, name)(spark, sys.argv[1]).count() > 0\n"
    )
    bare = {k: v for k, v in os.environ.items() if k not in ("SPARK_CONF_DIR", "PYSPARK_SUBMIT_ARGS")}
    root = os.path.dirname(os.path.dirname(os.path.abspath(jobs.__file__)))
    subprocess.run([sys.executable, "-c", script, sf0001], env={**bare, "PYTHONPATH": root}, check=True, timeout=300)

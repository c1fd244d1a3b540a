"""Commitments, repairs, account names, team tags and budget alerts on hand-worked rows, and the laws they keep.

Every value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from billweave import jobs
from billweave.operators import accounts as acc
from billweave.operators.commitments import commitment_plan
from billweave.operators.ingest import ingest_line_items
from billweave.operators.repair import repair_line_items
from billweave.operators.rollup import monthly_rollup
from billweave.operators.team_tags import RESOURCE, suggest_team_tags
from billweave.plans import jobs as stored_jobs
from billweave.schema import COST, KEPT_COLUMNS, TEAM_TAG
from billweave.session import new_work_dir
from billweave.streaming.budgets import budget_alerts, start_budget_stream
from billweave.streaming.ingest import LandingFolder

from rows import UTC, accounts, raw_rows
from test_stored_runs import land

ACCOUNT = "000000000042"
EXPORT = "payer_account_id string, payer_account_name string, linked_account_id string, linked_account_name string, billing_period_start timestamp"


def file_of(month: int, number: int = 1) -> str:
    return f"year=2022/month={month}/CUR-{number:05d}.snappy.parquet"


def line(item_id, cost=1.0, month=10, day=5, number=1, **other):
    start = dt.datetime(2022, month, day, tzinfo=UTC)
    dates = {"line_item_usage_start_date": start, "line_item_usage_end_date": start + dt.timedelta(days=1)}
    return {"identity_line_item_id": str(item_id), COST: cost, "source_file": file_of(month, number), **dates, **other}


# Commitments


@settings(max_examples=8, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(-3, 9), min_size=1), st.sampled_from(["0.28", "0.5", "0.9"]))
def test_no_other_commitment_costs_less(spark, costs, discount):
    days, paid = 10, 1 - float(discount)
    rows = [line(d, float(cost), day=d) for d, cost in costs.items()]
    found = commitment_plan(ingest_line_items([raw_rows(spark, rows)]), days, Decimal(discount)).collect()
    demand = [max(costs.get(d, 0), 0) for d in range(max(costs) - days + 1, max(costs) + 1)]
    if not any(demand):
        assert not found
        return
    prices = {u * paid: days * u * paid + sum(max(d - u, 0) for d in demand) for u in {0, *demand}}
    best = min(prices.values())
    (row,) = found
    assert row["on_demand_cost"] == sum(demand) and row["planned_cost"] == pytest.approx(best)
    assert row["planned_cost"] <= row["on_demand_cost"]
    assert row["commitment"] == pytest.approx(min(c for c, price in prices.items() if price < best + 1e-9))


def test_only_short_usage_counts_as_demand(spark):
    long = {"line_item_usage_end_date": dt.datetime(2022, 10, 9, tzinfo=UTC)}
    rows = [line(1, None), line(2, 5.0, **long), line(3, 5.0, line_item_line_item_type="Fee"), line(4, 2.0, product_product_name=None)]
    found = commitment_plan(ingest_line_items([raw_rows(spark, rows)])).collect()
    assert [(r["product_product_name"], r["on_demand_cost"], r["commitment"], r["planned_cost"]) for r in found] == [(None, 2, 0.0, 2.0)]


# Repairs


def test_missing_values_come_from_other_line_items(spark):
    rows = [
        line(1), line(2, bill_invoice_id=""), line(3, bill_invoice_id=None, product_product_name="NA"),
        # Another entity bills on two invoices, so neither can be told; nulls in it are equal.
        line(4, bill_billing_entity=None, bill_invoice_id="7"), line(5, bill_billing_entity=None, bill_invoice_id="8"),
        line(6, bill_billing_entity=None, bill_invoice_id=None),
        line(7, bill_invoicing_entity=None, bill_invoice_id="9"), line(8, bill_invoicing_entity=None, bill_invoice_id="null"),
        # Of two equally common names the first in order wins; a missing code finds none.
        line(9, line_item_product_code="db", product_product_name="b"), line(10, line_item_product_code="db", product_product_name="B"),
        line(11, line_item_product_code="db", product_product_name=None), line(12, line_item_product_code=None, product_product_name=None),
        line(13, month=11, bill_invoice_id=""),
    ]
    items = ingest_line_items([raw_rows(spark, rows)])
    once = repair_line_items(items)
    found = {int(r["identity_line_item_id"]): (r["bill_invoice_id"], r["product_product_name"], r["repair"]) for r in once.collect()}
    assert found == {
        1: ("100", "Compute", "complete"), 2: ("100", "Compute", "repaired"), 3: ("100", "Compute", "repaired"),
        4: ("7", "Compute", "complete"), 5: ("8", "Compute", "complete"), 6: (None, "Compute", "incomplete"),
        7: ("9", "Compute", "complete"), 8: ("9", "Compute", "repaired"),
        9: ("100", "b", "complete"), 10: ("100", "B", "complete"), 11: ("100", "B", "repaired"), 12: ("100", None, "incomplete"),
        13: ("", "Compute", "incomplete"),
    }
    again = repair_line_items(once.drop("repair"))
    assert sorted(again.drop("repair").collect(), key=str) == sorted(once.drop("repair").collect(), key=str)


def test_repaired_cost_reaches_the_rollup(spark, sf001):
    before = monthly_rollup(jobs.ingest_line_items(spark, sf001)).agg(F.sum("discount_spp_discount"), F.count("*")).first()
    repaired = stored_jobs.repair_line_items(spark, sf001)
    after = monthly_rollup(repaired).agg(F.sum("discount_spp_discount"), F.count("*")).first()
    assert after[1] > before[1]
    assert repaired.where("repair = 'repaired'").count() > 0


# Account names


def test_every_account_gets_one_name(spark):
    def exported(month, payer, payer_name, linked=None, linked_name=None):
        return (payer, payer_name, linked, linked_name, dt.datetime(2022, month, 1, tzinfo=UTC))

    reports = raw_rows(spark, [line(1), line(1), line(2, line_item_usage_account_id="")])
    kept = accounts(spark, [(1, "one"), (1, "one"), (1, "NA"), (2, "b"), (2, "a"), (3, "c"), (3, "d"), (4, None)])
    export = spark.createDataFrame(
        [exported(1, "1", "other", "3", "old"), exported(5, "1", "other", "000000000003", "new"), exported(5, "1", None, "3", "newer"),
         exported(6, "1", None, "3", ""), exported(2, "1234567890123", "long id", None, "nobody")], EXPORT)
    found = {r["account_id"]: (r["name"], r["source"]) for r in acc.complete_account_list(reports, kept, export).collect()}
    assert found == {
        "000000000001": ("one", "list"), "000000000002": ("a", "conflict"), "000000000003": ("new", "export"), "000000000004": (None, "none"),
        ACCOUNT: (None, "none"), "000000000900": (None, "none"), "1234567890123": ("long id", "export"),
    }


def test_enrichment_accepts_the_complete_list_where_the_kept_one_stops_it(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rollup = jobs.monthly_rollup(spark, folder)
    with pytest.raises(acc.AccountNameConflict):
        jobs.enrich_accounts(spark, folder)
    enriched = acc.enrich_accounts(rollup, stored_jobs.complete_account_list(spark, folder))
    assert enriched.count() == rollup.count() and enriched.where("account_id_usage IS NULL").isEmpty()


# Team tags


def tagged_items(spark, rows):
    return ingest_line_items([raw_rows(spark, rows)], [*KEPT_COLUMNS, TEAM_TAG, RESOURCE])


def team(item_id, name, month=10, resource=None, account="42", **other):
    return line(item_id, month=month, line_item_usage_account_id=account, **{TEAM_TAG: name, RESOURCE: resource}, **other)


def test_the_strongest_hint_names_the_team(spark):
    rows = [
        team(1, "a", resource="disk"), team(2, "b"), team(3, "b"), team(4, "c", account="7"), team(5, "c", account="7"), team(6, "c", account="7"),
        team(7, None, resource="disk"), team(8, "", resource=""), team(9, None, account="5"),
        team(10, "a", month=11), team(11, "a", month=11), team(12, "z", month=11, resource="disk"), team(13, None, month=11),
        team(14, None, tenant="untagged"), team(15, "only", tenant="new"),
    ]
    found = {int(r["identity_line_item_id"]): r for r in suggest_team_tags(tagged_items(spark, rows)).collect()}
    assert {i: (r["kind"], r["actual_team"], r["suggested_team"]) for i, r in found.items()} == {
        7: ("suggestion", None, "a"), 8: ("suggestion", None, "a"), 9: ("suggestion", None, "a"), 13: ("suggestion", None, "a"),
        10: ("test", "a", "b"), 11: ("test", "a", "b"), 12: ("test", "z", "a"),
        14: ("suggestion", None, None), 15: ("test", "only", None),
    }
    assert all(0 <= r["confidence"] <= 1 for r in found.values())
    assert found[14]["confidence"] == 0 and found[10]["confidence"] == pytest.approx((2 + 3 / 6) / (3 + 1))


def test_tests_learn_nothing_from_the_last_month(spark):
    earlier = [team(1, "a"), team(2, "b", resource="disk"), team(3, "a")]
    last = [team(4, "b", month=11, resource="disk"), team(5, "b", month=11), team(6, "b", month=11, account="8")]
    changed = [{**r, TEAM_TAG: "x"} for r in last]

    def suggested(rows):
        return {r["identity_line_item_id"]: (r["suggested_team"], r["confidence"]) for r in suggest_team_tags(tagged_items(spark, rows)).collect()}

    assert suggested(earlier + last) == suggested(earlier + changed)


def test_suggestions_are_as_good_as_the_accounts_usual_team(spark, sf001):
    kept = [*KEPT_COLUMNS, TEAM_TAG]
    items = jobs.ingest_line_items(spark, sf001, kept).where(f"{TEAM_TAG} <> ''").select("tenant", "period", "line_item_usage_account_id", TEAM_TAG).toPandas()
    tests = jobs.suggest_team_tags(spark, sf001).where("kind = 'test'").toPandas()
    last = tests.groupby("tenant")["period"].first()
    early = items[items["period"] < items["tenant"].map(last)]
    usual = early.groupby(["tenant", "line_item_usage_account_id"])[TEAM_TAG].agg(lambda t: min(t.mode()))
    named = [usual.get((r.tenant, r.line_item_usage_account_id)) == r.actual_team for r in tests.itertuples()]
    right = (tests["suggested_team"] == tests["actual_team"]).mean()
    assert len(tests) > 100 and right >= sum(named) / len(tests) - len(tests) ** -0.5


# Budget alerts


def test_late_files_revise_alerts_in_any_order(spark):
    september = raw_rows(spark, [line(1, 10.0, month=9), line(2, None, month=9)])
    october = raw_rows(
        spark,
        # Usage of September, billed in October, counts on the month's first day.
        [line(3, 4.0, line_item_usage_start_date=dt.datetime(2022, 9, 20, tzinfo=UTC)), line(4, 6.0, day=3), line(5, 1.0, day=7), line(6, -9.0, day=9)],
    )
    late_september = raw_rows(spark, [line(7, 0.5, month=9, number=2)])
    late_october = raw_rows(spark, [line(8, 3.0, day=2, number=2)])
    schema = september.drop("tenant", "source_file", "file_modified_at").schema

    def alerts_after(batches):
        work = new_work_dir(spark, "test-budgets")
        seen = []
        for k, batch in enumerate(batches):
            # Each folder is a new stream, so a file that lands twice is told by the store's records alone.
            land(batch, f"{work}/landing-{k}")
            folder = LandingFolder(root=f"{work}/landing-{k}", schema=schema, name="current")
            start_budget_stream(spark, [folder], f"{work}/store", f"{work}/checkpoint-{k}").awaitTermination()
            seen.append([(r["period"], r["alert_date"].day, float(r["cost_to_date"]), float(r["budget"])) for r in budget_alerts(spark, f"{work}/store").collect()])
        return seen

    assert alerts_after([september, october, october, late_september, late_october]) == [
        [], [("2022_10", 7, 11.0, 10.0)], [("2022_10", 7, 11.0, 10.0)], [("2022_10", 7, 11.0, 10.5)], [("2022_10", 3, 13.0, 10.5)],
    ]
    assert alerts_after([late_october.unionByName(october), september.unionByName(late_september)])[-1] == [("2022_10", 3, 13.0, 10.5)]
    # A dearer September withdraws the alert.
    assert alerts_after([september, october, raw_rows(spark, [line(9, 5.0, month=9, number=3)])])[-1] == []

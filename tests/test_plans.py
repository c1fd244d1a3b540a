"""Physical plans: pruned scans, broadcast dimension joins, no Python on line items."""

from __future__ import annotations

from billweave import jobs
from billweave.sources.reports import report_periods


def plan_of(df) -> str:
    """The formatted physical plan, as `explain("formatted")` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_line_item_reports_read_only_kept_columns(spark, sf001):
    plan = plan_of(jobs.cost_by_product(spark, sf001))
    for unused in ("line_item_line_item_description", "line_item_resource_id", "resource_tags_user_team",
                   "line_item_blended_cost", "identity_time_interval"):
        assert unused not in plan, unused


def test_projection_reaches_the_scan(spark, sf001):
    plan = plan_of(jobs.select_columns_like(spark, sf001))
    assert "line_item_blended_cost" in plan
    assert "line_item_usage_amount" not in plan


def test_enrichment_broadcasts_the_dimension(spark, sf001):
    plan = plan_of(jobs.enrich_accounts(spark, sf001))
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in tree


def test_no_python_evaluation_in_the_invoice_chain(spark, sf001):
    plan = plan_of(jobs.invoice_lines(spark, sf001))
    assert "EvalPython" not in plan
    assert "PythonUDF" not in plan


def test_head_rows_is_a_top_k(spark, sf001):
    plan = plan_of(jobs.head_rows(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_month_filter_is_pushed_to_the_scan(spark, sf001):
    plan = plan_of(jobs.scan_period(spark, sf001, "orion", "2022_10"))
    assert "PushedFilters: [IsNotNull(tenant), EqualTo(tenant,orion)]" in plan


def test_last_month_skips_other_files_in_the_scan(spark, sf001):
    plan = plan_of(jobs.scan_period(spark, sf001, "orion", "last"))
    assert "GreaterThanOrEqual(source_file,year=" in plan and "LessThanOrEqual(source_file,year=" in plan


def test_months_are_worked_out_once_per_file(spark, sf001):
    tree = plan_of(report_periods(jobs.BillingTables(spark, sf001).raw_layouts()))
    first = next(part for part in tree.split("\n\n") if "HashAggregate" in part.split("\n")[0] and "Keys" in part)
    assert "regexp_extract" not in first and "source_file" in first


def test_invoice_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(jobs.invoice_detail(spark, sf001, {"bill_invoice_id": "1000090314"}))
    assert "EqualTo(bill_invoice_id,1000090314)" in plan


def test_invoice_chain_shuffle_budget(spark, sf001):
    # Fact side: deduplication, rollup, per-type subtotals, invoice lines.
    # Dimension side: one distinct per broadcast copy of the account list.
    tree = plan_of(jobs.invoice_lines(spark, sf001)).split("\n\n")[0]
    assert tree.count("Exchange (") - tree.count("BroadcastExchange (") <= 6
    assert tree.count("BroadcastExchange (") == 2


def test_account_presence_scans_each_raw_table_once(spark, sf001):
    plan = plan_of(jobs.account_present(spark, sf001))
    assert plan.count("/cur_lines.parquet]") == 1
    assert plan.count("/cur_lines_legacy.parquet]") == 1

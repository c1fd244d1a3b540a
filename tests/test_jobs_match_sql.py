"""Each job equals its equivalent SQL, run by DuckDB over the same stored tables."""

from __future__ import annotations

import os

import pytest

from billweave import jobs
from billweave.operators import accounts, audit, chargeback, commitments, drivers, export, ingest, invoices, quality, repair, reports, rollup, trends
from billweave.plans import incremental, run
from billweave.plans import jobs as stored_jobs
from billweave.sources import reports as raw_reports
from billweave.sources import tables

from sqlcheck import assert_same_rows, duck

CASES = {
    "scan_raw_reports": (jobs.scan_raw_reports, raw_reports.SCAN_RAW_REPORTS_SQL),
    "scan_period": (jobs.scan_period, raw_reports.SCAN_PERIOD_SQL),
    "files_by_pattern": (jobs.files_by_pattern, raw_reports.FILES_BY_PATTERN_SQL),
    "select_columns_like": (jobs.select_columns_like, raw_reports.SELECT_COLUMNS_LIKE_SQL),
    "load_approved_lines": (jobs.load_approved_lines, tables.LOAD_APPROVED_LINES_SQL),
    "ingest_line_items": (jobs.ingest_line_items, ingest.LINE_ITEMS_SQL),
    "ingest_counts": (jobs.ingest_counts, ingest.INGEST_COUNTS_SQL),
    "duplicate_line_items": (jobs.duplicate_line_items, ingest.DUPLICATE_LINE_ITEMS_SQL),
    "lines_by_item_types": (jobs.lines_by_item_types, ingest.LINES_BY_ITEM_TYPES_SQL),
    "distinct_values": (jobs.distinct_values, ingest.DISTINCT_VALUES_SQL),
    "prepare_accounts": (jobs.prepare_accounts, accounts.PREPARE_ACCOUNTS_SQL),
    "account_name_conflicts": (jobs.account_name_conflicts, accounts.ACCOUNT_NAME_CONFLICTS_SQL),
    "extract_accounts": (stored_jobs.extract_accounts, accounts.EXTRACT_ACCOUNTS_SQL),
    "append_accounts": (stored_jobs.append_accounts, accounts.APPEND_ACCOUNTS_SQL),
    "export_account_renames": (jobs.export_account_renames, accounts.EXPORT_ACCOUNT_RENAMES_SQL),
    "monthly_rollup": (jobs.monthly_rollup, rollup.MONTHLY_ROLLUP_SQL),
    "dropped_key_rows": (jobs.dropped_key_rows, rollup.DROPPED_KEY_ROWS_SQL),
    "cost_by_usage_interval": (jobs.cost_by_usage_interval, rollup.COST_BY_USAGE_INTERVAL_SQL),
    "enrich_accounts": (jobs.enrich_accounts, accounts.ENRICH_ACCOUNTS_SQL),
    "invoice_lines": (jobs.invoice_lines, invoices.INVOICE_LINES_SQL),
    "subtotals_by_item_type": (jobs.subtotals_by_item_type, invoices.SUBTOTALS_BY_ITEM_TYPE_SQL),
    "item_type_pivot": (jobs.item_type_pivot, invoices.ITEM_TYPE_PIVOT_SQL),
    "collapse_pivot": (jobs.collapse_pivot, invoices.COLLAPSE_PIVOT_SQL),
    "discount_rule_differences": (jobs.discount_rule_differences, invoices.DISCOUNT_RULE_DIFFERENCES_SQL),
    "currency_mixed_lines": (jobs.currency_mixed_lines, invoices.CURRENCY_MIXED_LINES_SQL),
    "total_cost": (jobs.total_cost, reports.TOTAL_COST_SQL),
    "cost_by_product": (jobs.cost_by_product, reports.COST_BY_PRODUCT_SQL),
    "cost_by_account": (jobs.cost_by_account, reports.COST_BY_ACCOUNT_SQL),
    "cost_by_account_product": (jobs.cost_by_account_product, reports.COST_BY_ACCOUNT_PRODUCT_SQL),
    "cost_by_account_product_currency": (
        jobs.cost_by_account_product_currency,
        reports.COST_BY_ACCOUNT_PRODUCT_CURRENCY_SQL,
    ),
    "cost_by_entity_product_code": (jobs.cost_by_entity_product_code, reports.COST_BY_ENTITY_PRODUCT_CODE_SQL),
    "usage_outside_period": (jobs.usage_outside_period, reports.USAGE_OUTSIDE_PERIOD_SQL),
    "invoice_detail": (jobs.invoice_detail, reports.INVOICE_DETAIL_SQL),
    "invoice_cost_by_name_product": (jobs.invoice_cost_by_name_product, reports.INVOICE_COST_BY_NAME_PRODUCT_SQL),
    "cost_by_invoice_account_type": (jobs.cost_by_invoice_account_type, reports.COST_BY_INVOICE_ACCOUNT_TYPE_SQL),
    "invoice_components": (jobs.invoice_components, reports.INVOICE_COMPONENTS_SQL),
    "single_invoice_totals": (jobs.single_invoice_totals, reports.SINGLE_INVOICE_TOTALS_SQL),
    "totals_by_invoice": (jobs.totals_by_invoice, reports.TOTALS_BY_INVOICE_SQL),
    "totals_by_invoice_account": (jobs.totals_by_invoice_account, reports.TOTALS_BY_INVOICE_ACCOUNT_SQL),
    "negative_usage": (jobs.negative_usage, reports.NEGATIVE_USAGE_SQL),
    "unnamed_usage_accounts": (jobs.unnamed_usage_accounts, reports.UNNAMED_USAGE_ACCOUNTS_SQL),
    "account_present": (jobs.account_present, reports.ACCOUNT_PRESENT_SQL),
    "spend_by_account_month": (jobs.spend_by_account_month, reports.SPEND_BY_ACCOUNT_MONTH_SQL),
    "invoice_cross_check": (jobs.invoice_cross_check, reports.INVOICE_CROSS_CHECK_SQL),
    "run_summary": (jobs.run_summary, reports.RUN_SUMMARY_SQL),
    "expect_not_null": (jobs.expect_not_null, quality.EXPECT_NOT_NULL_SQL),
    "expect_between": (jobs.expect_between, quality.EXPECT_BETWEEN_SQL),
    "reconcile_summary": (jobs.reconcile_summary, quality.RECONCILE_SUMMARY_SQL),
    "validate_against_profile": (jobs.validate_against_profile, quality.VALIDATE_AGAINST_PROFILE_SQL),
    "invoice_lines_by_currency": (jobs.invoice_lines_by_currency, invoices.INVOICE_LINES_BY_CURRENCY_SQL),
    "cost_by_currency": (jobs.cost_by_currency, reports.COST_BY_CURRENCY_SQL),
    "team_chargeback": (jobs.team_chargeback, chargeback.TEAM_CHARGEBACK_SQL),
    "account_name_history": (jobs.account_name_history, export.ACCOUNT_NAME_HISTORY_SQL),
    "reconcile_billing_export": (jobs.reconcile_billing_export, export.RECONCILE_BILLING_EXPORT_SQL),
    "daily_cost_spikes": (jobs.daily_cost_spikes, trends.DAILY_COST_SPIKES_SQL),
    "double_counted_cost": (jobs.double_counted_cost, audit.DOUBLE_COUNTED_COST_SQL),
    "invoice_bridge": (jobs.invoice_bridge, audit.INVOICE_BRIDGE_SQL),
    "cost_change_drivers": (jobs.cost_change_drivers, drivers.COST_CHANGE_DRIVERS_SQL),
    "commitment_plan": (jobs.commitment_plan, commitments.COMMITMENT_PLAN_SQL),
    "complete_account_list": (stored_jobs.complete_account_list, accounts.COMPLETE_ACCOUNT_LIST_SQL),
    "repair_line_items": (stored_jobs.repair_line_items, repair.REPAIR_LINE_ITEMS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), duck(sf001, sql))


STORED_CASES = {
    "list_report_files": (stored_jobs.list_report_files, incremental.LIST_REPORT_FILES_SQL),
    "month_file_names": (stored_jobs.month_file_names, incremental.MONTH_FILE_NAMES_SQL),
    "pending_files": (stored_jobs.pending_files, incremental.PENDING_FILES_SQL),
    "pending_rollup_periods": (stored_jobs.pending_rollup_periods, incremental.PENDING_ROLLUP_PERIODS_SQL),
    "pending_enrich_periods": (stored_jobs.pending_enrich_periods, incremental.PENDING_ENRICH_PERIODS_SQL),
    "late_files": (stored_jobs.late_files, incremental.LATE_FILES_SQL),
    "remaining_work": (stored_jobs.remaining_work, incremental.RESUME_PLAN_SQL),
    "reconcile_with_approved": (jobs.reconcile_with_approved, quality.RECONCILE_WITH_APPROVED_SQL),
    "head_rows": (jobs.head_rows, ingest.HEAD_ROWS_SQL),
    "billing_run": (stored_jobs.billing_run, invoices.INVOICE_LINES_SQL),
    "refresh_periods": (stored_jobs.refresh_periods, run.REFRESHED_LATE_PERIODS_SQL),
    "export_invoice_csv": (stored_jobs.export_invoice_csv, invoices.INVOICE_LINES_SQL),
}


@pytest.mark.parametrize("name", sorted(STORED_CASES))
def test_stored_job_matches_sql(spark, sf001, name):
    job, sql = STORED_CASES[name]
    assert_same_rows(job(spark, sf001), duck(sf001, sql))


# The odd tables hold nulls, repeated rows and repeated keys. Their account
# list gives one id two names, so only queries that do not attach names run.
ODD_CASES = [
    "scan_raw_reports",
    "scan_period",
    "files_by_pattern",
    "select_columns_like",
    "load_approved_lines",
    "ingest_line_items",
    "ingest_counts",
    "duplicate_line_items",
    "lines_by_item_types",
    "distinct_values",
    "prepare_accounts",
    "account_name_conflicts",
    "extract_accounts",
    "append_accounts",
    "export_account_renames",
    "monthly_rollup",
    "dropped_key_rows",
    "cost_by_usage_interval",
    "total_cost",
    "cost_by_product",
    "cost_by_account",
    "cost_by_account_product",
    "cost_by_account_product_currency",
    "cost_by_entity_product_code",
    "cost_by_currency",
    "usage_outside_period",
    "invoice_components",
    "account_present",
    "expect_not_null",
    "expect_between",
    "team_chargeback",
    "account_name_history",
    "reconcile_billing_export",
    "daily_cost_spikes",
    "double_counted_cost",
    "cost_change_drivers",
    "commitment_plan",
    "complete_account_list",
    "repair_line_items",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_sql_on_odd_tables(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), duck(folder, sql))


@pytest.mark.parametrize(
    "name", ["list_report_files", "month_file_names", "pending_files", "pending_rollup_periods",
             "pending_enrich_periods", "late_files", "remaining_work"]
)
def test_stored_job_matches_sql_on_odd_tables(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    job, sql = STORED_CASES[name]
    assert_same_rows(job(spark, folder), duck(folder, sql))

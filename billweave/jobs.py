"""Ready-to-run jobs over a folder of billing tables.

Each job takes a Spark session and the folder holding the stored tables
(`cur_lines`, `cur_lines_legacy`, `account_list`, `billing_export`,
`approved_invoice_lines`, `staged_files`, `finished_periods`, one Parquet
table each) and returns a DataFrame. The stages are composed lazily, so each
job is one plan that Spark optimizes as a whole: only the columns a report
needs are read, and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billweave.functions import period_from_path
from billweave.operators import accounts as acc
from billweave.operators import audit, chargeback, commitments, drivers, export, ingest
from billweave.operators import invoices as inv
from billweave.operators import quality
from billweave.operators import reports
from billweave.operators import rollup as roll
from billweave.operators import team_tags, trends
from billweave.operators.rollup import key_missing
from billweave.schema import CURRENT_TABLE_SCHEMA, KEPT_COLUMNS, LEGACY_TABLE_SCHEMA, TEAM_TAG, InvoiceOptions
from billweave.session import checkpoint_dir, join_small
from billweave.sources import reports as raw_reports
from billweave.sources import tables

# The stored raw tables and the layout each one is declared with.
RAW_TABLES = {"cur_lines": CURRENT_TABLE_SCHEMA, "cur_lines_legacy": LEGACY_TABLE_SCHEMA}


class BillingTables:
    """The stored tables of one folder, read on demand."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def raw_layouts(self) -> list[DataFrame]:
        """Both raw tables, each read with its declared layout."""
        return [
            self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
            for name, schema in RAW_TABLES.items()
        ]

    def line_items(self, kept: list[str] = KEPT_COLUMNS) -> DataFrame:
        return ingest.ingest_line_items(self.raw_layouts(), kept)

    def dimension(self) -> DataFrame:
        return acc.prepare_accounts(self.table("account_list"))

    def rollup(self, null_keys: str = "drop") -> DataFrame:
        return roll.monthly_rollup(self.line_items(), null_keys)

    def enriched(self, null_keys: str = "drop") -> DataFrame:
        return acc.enrich_accounts(self.rollup(null_keys), self.dimension())

    def invoice_lines(self, options: InvoiceOptions = InvoiceOptions()) -> DataFrame:
        return inv.invoice_lines(self.enriched(options.null_keys), options)


def _first_invoice_id(t: BillingTables) -> str | None:
    """Lowest invoice id present in the raw reports, ignoring empty and NA-like ids.

    Only the invoice id column is read. With a literal id, the filter of the
    invoice reports reaches the Parquet scan through the rollup and the joins.
    """
    ids = None
    for raw in t.raw_layouts():
        part = raw.select("bill_invoice_id").where(~key_missing("bill_invoice_id"))
        ids = part if ids is None else ids.unionByName(part)
    row = ids.agg(F.min("bill_invoice_id").alias("i")).first()
    return None if row is None else row["i"]


# Sources and ingest


def scan_raw_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row of both layouts, with its source file and month."""
    return raw_reports.scan_raw_reports(BillingTables(spark, folder).raw_layouts())


def scan_period(spark: SparkSession, folder: str, tenant: str = "orion", period: str = "last") -> DataFrame:
    """Raw rows of one tenant's month, or of its first or last month."""
    return raw_reports.scan_period(BillingTables(spark, folder).raw_layouts(), tenant, period)


def files_by_pattern(spark: SparkSession, folder: str, pattern: str = raw_reports.DEFAULT_FILE_PATTERN) -> DataFrame:
    """Raw rows of files whose path matches a pattern, with the captured year and month."""
    return raw_reports.files_by_pattern(BillingTables(spark, folder).raw_layouts(), pattern)


def select_columns_like(spark: SparkSession, folder: str, text: str = "cost") -> DataFrame:
    """The current-layout raw table projected onto columns whose names contain `text`."""
    return raw_reports.select_columns_like(BillingTables(spark, folder).table("cur_lines"), text)


def duplicate_line_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every copy of each current-layout raw row that occurs more than once."""
    return ingest.duplicate_line_items(BillingTables(spark, folder).table("cur_lines"))


def ingest_line_items(spark: SparkSession, folder: str, kept: list[str] = KEPT_COLUMNS) -> DataFrame:
    """Clean line items from both raw layouts, with the `kept` report columns."""
    return BillingTables(spark, folder).line_items(kept)


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw file: width, rows, kept rows and repeats dropped."""
    return ingest.ingest_counts(BillingTables(spark, folder).raw_layouts())


def lines_by_item_types(spark: SparkSession, folder: str, types: list[str] | None = None) -> DataFrame:
    """Line items of the given item types (default Tax, Usage, Fee)."""
    return ingest.lines_by_item_types(BillingTables(spark, folder).line_items(), types)


def distinct_values(spark: SparkSession, folder: str, column: str = "line_item_line_item_type") -> DataFrame:
    """Distinct values of one line-item column."""
    return ingest.distinct_values(BillingTables(spark, folder).line_items(), column)


def head_rows(spark: SparkSession, folder: str, n: int = 20, offset: int = 0) -> DataFrame:
    """The first n line items by payer and cost."""
    return ingest.head_rows(BillingTables(spark, folder).line_items(), n, offset)


def load_approved_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Finance-approved invoice lines with typed columns."""
    return tables.load_approved_lines(BillingTables(spark, folder).table("approved_invoice_lines"))


# Accounts


def prepare_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The account dimension: padded ids, exact repeats removed."""
    return BillingTables(spark, folder).dimension()


def account_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Account ids with more than one name in the dimension."""
    return acc.account_name_conflicts(BillingTables(spark, folder).dimension())


def export_account_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Linked accounts that appear under more than one name in the billing export."""
    return acc.export_account_renames(BillingTables(spark, folder).table("billing_export"))


# Rollup, enrichment and invoices


def monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Line items summed per month over the rollup keys."""
    return BillingTables(spark, folder).rollup()


def dropped_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Line items the rollup drops for a missing key, per tenant and month."""
    return roll.dropped_key_rows(BillingTables(spark, folder).line_items())


def enrich_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The rollup with payer and usage account names."""
    return BillingTables(spark, folder).enriched()


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines per account and product."""
    return BillingTables(spark, folder).invoice_lines()


def subtotals_by_item_type(spark: SparkSession, folder: str) -> DataFrame:
    """Cost and SPP discount per invoice key and item type."""
    return inv.subtotals_by_item_type(BillingTables(spark, folder).enriched())


def item_type_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Per-type subtotals pivoted to one cost column per item type."""
    return inv.item_type_pivot(inv.subtotals_by_item_type(BillingTables(spark, folder).enriched()))


def collapse_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """The item-type pivot collapsed to one row per invoice key."""
    subtotals = inv.subtotals_by_item_type(BillingTables(spark, folder).enriched())
    return inv.collapse_pivot(inv.item_type_pivot(subtotals))


def discount_rule_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines where the two SPP discount rules disagree."""
    return inv.discount_rule_differences(BillingTables(spark, folder).enriched())


def currency_mixed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines that add amounts in more than one currency."""
    return inv.currency_mixed_lines(BillingTables(spark, folder).enriched())


# Reports


def total_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Total line-item cost per tenant and month."""
    return reports.total_cost(BillingTables(spark, folder).line_items())


def cost_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Line-item cost per product, tenant and month."""
    return reports.cost_by_product(BillingTables(spark, folder).line_items())


def cost_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Line-item cost per usage account, tenant and month."""
    return reports.cost_by_account(BillingTables(spark, folder).line_items())


def cost_by_account_product(spark: SparkSession, folder: str) -> DataFrame:
    """Line-item cost per usage account and product."""
    return reports.cost_by_account_product(BillingTables(spark, folder).line_items())


def cost_by_account_product_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Line-item cost per usage account, product and currency."""
    return reports.cost_by_account_product_currency(BillingTables(spark, folder).line_items())


def cost_by_entity_product_code(spark: SparkSession, folder: str) -> DataFrame:
    """Line-item cost by invoicing entity, payer, account, type, product code and currency."""
    return reports.cost_by_entity_product_code(BillingTables(spark, folder).line_items())


def cost_by_usage_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Line-item cost by the rollup keys without billing-period dates, over all history."""
    return roll.cost_by_usage_interval(BillingTables(spark, folder).line_items())


def usage_outside_period(spark: SparkSession, folder: str) -> DataFrame:
    """Line items with usage outside their billing period."""
    return reports.usage_outside_period(BillingTables(spark, folder).line_items())


def invoice_detail(spark: SparkSession, folder: str, conditions: dict[str, object] | None = None) -> DataFrame:
    """Enriched rollup rows of one invoice (default: the lowest invoice id in the raw reports)."""
    t = BillingTables(spark, folder)
    if conditions is None:
        conditions = {"bill_invoice_id": _first_invoice_id(t)}
    return ingest.filter_equals(t.enriched(), conditions)


def negative_usage(spark: SparkSession, folder: str, invoice_id: str | None = None) -> DataFrame:
    """Usage rows of the enriched rollup with negative cost."""
    return reports.negative_usage(BillingTables(spark, folder).enriched(), invoice_id)


def unnamed_usage_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Usage accounts with no name in the dimension."""
    return reports.unnamed_usage_accounts(BillingTables(spark, folder).enriched())


def invoice_cost_by_name_product(spark: SparkSession, folder: str, invoice_id: str | None = None) -> DataFrame:
    """One invoice's cost by usage account name and product (default: the lowest invoice id in the raw reports)."""
    t = BillingTables(spark, folder)
    if invoice_id is None:
        invoice_id = _first_invoice_id(t)
    return reports.invoice_cost_by_name_product(t.enriched(), invoice_id)


def cost_by_invoice_account_type(spark: SparkSession, folder: str) -> DataFrame:
    """Cost and SPP discount per invoice, usage account and item type."""
    return reports.cost_by_invoice_account_type(BillingTables(spark, folder).enriched())


def invoice_components(spark: SparkSession, folder: str, invoice_id: str | None = None) -> DataFrame:
    """Each invoice's components straight from the rollup."""
    return reports.invoice_components(BillingTables(spark, folder).rollup(), invoice_id)


def single_invoice_totals(spark: SparkSession, folder: str, invoice_id: str | None = None) -> DataFrame:
    """The five invoice measures of one invoice, or of all."""
    return reports.single_invoice_totals(BillingTables(spark, folder).invoice_lines(), invoice_id)


def totals_by_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """The five invoice measures per invoice."""
    return reports.totals_by_invoice(BillingTables(spark, folder).invoice_lines())


def totals_by_invoice_account(spark: SparkSession, folder: str) -> DataFrame:
    """The five invoice measures per invoice, billing period and account name."""
    return reports.totals_by_invoice_account(BillingTables(spark, folder).invoice_lines())


def account_present(spark: SparkSession, folder: str, ids: list[str] | None = None) -> DataFrame:
    """Whether account ids occur as usage accounts in the rollup (default: every dimension id)."""
    t = BillingTables(spark, folder)
    given = (
        t.dimension().select("account_id")
        if ids is None
        else spark.createDataFrame([(i,) for i in ids], "account_id string")
    )
    return reports.account_present(t.rollup(), given)


def spend_by_account_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly spend per usage account with the change from its previous month."""
    return reports.spend_by_account_month(BillingTables(spark, folder).invoice_lines())


def invoice_cross_check(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice totals from the rollup next to the sums of their invoice lines."""
    t = BillingTables(spark, folder)
    # Both sides read the rollup; it is staged once in the checkpoint folder.
    checkpoint_dir(spark)
    rollup = t.rollup().checkpoint()
    enriched = acc.enrich_accounts(rollup, t.dimension())
    return reports.invoice_cross_check(rollup, inv.invoice_lines(enriched))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and month: raw rows, line items, rollup rows, invoice lines and total."""
    t = BillingTables(spark, folder)
    layouts = t.raw_layouts()
    files = raw_reports.report_files(layouts).withColumn("period", period_from_path(F.col("source_file")))
    # One deduplication feeds every count: the keyed sums are staged once.
    checkpoint_dir(spark)
    keyed = roll.keyed_sums(ingest.ingest_line_items(layouts)).checkpoint()
    items = keyed.groupBy("tenant", "period").agg(F.sum("line_items").alias("line_items"))
    rollup = roll.rollup_from_keyed(keyed)
    lines = inv.invoice_lines(acc.enrich_accounts(rollup, t.dimension()))
    return reports.run_summary(files, items, rollup, lines)


# Data quality


def expect_not_null(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Null counts of chosen raw report columns."""
    cols = columns if columns is not None else ["bill_invoice_id", "line_item_usage_amount"]
    return quality.expect_not_null(BillingTables(spark, folder).table("cur_lines"), cols)


def expect_between(spark: SparkSession, folder: str, column: str = "line_item_usage_amount") -> DataFrame:
    """New-layout values checked against bounds learned from old-layout rows."""
    t = BillingTables(spark, folder)
    return quality.expect_between(t.table("cur_lines"), t.table("cur_lines_legacy"), column)


def profile_approved_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rule suite profiled from the approved invoice lines."""
    return quality.profile_table(BillingTables(spark, folder).table("approved_invoice_lines"))


def _orion_lines_in_approved_months(t: BillingTables, approved: DataFrame, tenant: str) -> DataFrame:
    months = approved.select("bill_billing_period_start_date").distinct()
    lines = t.invoice_lines().where(F.col("tenant") == tenant)
    return join_small(lines, months, "bill_billing_period_start_date", "left_semi")


def validate_against_profile(spark: SparkSession, folder: str, tenant: str = "orion") -> DataFrame:
    """The approved lines' profile applied as rules to computed invoice lines."""
    t = BillingTables(spark, folder)
    approved = t.table("approved_invoice_lines")
    suite = quality.profile_table(approved)
    return quality.validate_against_profile(_orion_lines_in_approved_months(t, approved, tenant), suite)


def reconcile_with_approved(spark: SparkSession, folder: str, tenant: str = "orion") -> DataFrame:
    """Every difference between computed and approved invoice lines."""
    t = BillingTables(spark, folder)
    approved = tables.load_approved_lines(t.table("approved_invoice_lines"))
    computed = _orion_lines_in_approved_months(t, approved, tenant)
    return quality.reconcile_tables(computed, approved).differences


def reconcile_summary(spark: SparkSession, folder: str, tenant: str = "orion") -> DataFrame:
    """Per approved invoice and month: approved and computed line counts and totals side by side."""
    t = BillingTables(spark, folder)
    approved = tables.load_approved_lines(t.table("approved_invoice_lines"))
    computed = _orion_lines_in_approved_months(t, approved, tenant).select(*approved.columns)
    return quality.reconcile_summary(computed, approved)


def cost_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Line-item cost and count per tenant, month and currency."""
    return reports.cost_by_currency(BillingTables(spark, folder).line_items())


def invoice_lines_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines with the currency as one more key, so no line adds amounts of two currencies."""
    return BillingTables(spark, folder).invoice_lines(inv.CURRENCY_OPTIONS)


def complete_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines that lose no line item: a missing key is a key value of its own."""
    return BillingTables(spark, folder).invoice_lines(InvoiceOptions(null_keys="keep"))


# Chargeback, trends and audits


def team_chargeback(spark: SparkSession, folder: str, tag: str = TEAM_TAG) -> DataFrame:
    """Each month's whole cost per team, untagged cost spread over the teams that share the account."""
    return chargeback.team_chargeback(BillingTables(spark, folder).line_items([*KEPT_COLUMNS, tag]), tag)


def account_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """From when to when each account carried which name in the billing export."""
    return export.account_name_history(BillingTables(spark, folder).table("billing_export"))


def reconcile_billing_export(spark: SparkSession, folder: str) -> DataFrame:
    """Billing export against usage reports per month, account, product and currency."""
    t = BillingTables(spark, folder)
    return export.reconcile_billing_export(t.line_items(), t.table("billing_export"))


def daily_cost_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which an account spent over three times its four-week average on a product."""
    return trends.daily_cost_spikes(BillingTables(spark, folder).line_items())


def forecast_account_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's expected cost next month, with a back-test on the last month."""
    checkpoint_dir(spark)
    return trends.forecast_account_cost(BillingTables(spark, folder).line_items())


def double_counted_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Cost counted more than once because a line item stands in several files of a month."""
    return audit.double_counted_cost(BillingTables(spark, folder).line_items())


def invoice_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and month, how line-item cost becomes the invoiced total and where the rest went."""
    t = BillingTables(spark, folder)
    checkpoint_dir(spark)
    return audit.invoice_bridge(roll.keyed_sums(t.line_items()).checkpoint(), t.dimension())


def cost_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Why usage cost changed from one month to the next: new and ended usage, quantities, prices."""
    checkpoint_dir(spark)
    return drivers.cost_change_drivers(BillingTables(spark, folder).line_items())


def daily_accrued_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per day, each line item's spread over the time it covers."""
    return drivers.daily_accrued_cost(BillingTables(spark, folder).line_items())


def commitment_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per payer and product, the daily spend commitment that would have made last year's usage cheapest."""
    checkpoint_dir(spark)
    return commitments.commitment_plan(BillingTables(spark, folder).line_items())


def suggest_team_tags(spark: SparkSession, folder: str, tag: str = TEAM_TAG) -> DataFrame:
    """The team each untagged line item probably belongs to, with a test on the last month."""
    checkpoint_dir(spark)
    return team_tags.suggest_team_tags(BillingTables(spark, folder).line_items([*KEPT_COLUMNS, tag, team_tags.RESOURCE]), tag)

"""Ready-to-run stored and incremental jobs over a folder of billing tables.

Jobs that write keep their output in a fresh folder below the session's
shared checkpoint folder (`spark.checkpoint.dir`), one folder per call.
The earlier-run records `staged_files` and `finished_periods` serve as the
manifests of a run that already happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billweave.jobs import BillingTables
from billweave.operators import accounts as acc
from billweave.operators.accounts import check_dimension, enrich_accounts
from billweave.operators.ingest import conformed_rows
from billweave.operators.invoices import invoice_lines
from billweave.operators.repair import repair_line_items as repaired
from billweave.operators.rollup import monthly_rollup
from billweave.plans import incremental, run
from billweave.plans.store import StageStore
from billweave.session import checkpoint_dir, new_work_dir
from billweave.sources.tables import ACCOUNT_LIST_SCHEMA, append_account_list, read_account_pairs, write_headed_csv


def _files(t: BillingTables) -> DataFrame:
    return incremental.raw_files(t.raw_layouts())


def list_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each tenant's raw files in order, with staged names and row counts."""
    return incremental.list_report_files(BillingTables(spark, folder).raw_layouts())


def month_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Staged file names of earlier runs mapped to their month-file names."""
    return incremental.month_file_names(BillingTables(spark, folder).table("staged_files"))


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw files earlier runs have not staged."""
    t = BillingTables(spark, folder)
    return incremental.pending_files(_files(t), t.table("staged_files"))


def pending_rollup_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Months with raw files and no finished rollup."""
    t = BillingTables(spark, folder)
    return incremental.pending_rollup_periods(_files(t), t.table("finished_periods"))


def pending_enrich_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Months with or due a rollup but no enriched output."""
    t = BillingTables(spark, folder)
    return incremental.pending_enrich_periods(_files(t), t.table("finished_periods"))


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw files skip-existing runs never bring in: restated or late for their rollup."""
    t = BillingTables(spark, folder)
    return incremental.late_files(_files(t), t.table("staged_files"), t.table("finished_periods"))


def remaining_work(spark: SparkSession, folder: str) -> DataFrame:
    """What earlier runs left to do: files to stage and months to finish."""
    t = BillingTables(spark, folder)
    return incremental.resume_plan(_files(t), t.table("staged_files"), t.table("finished_periods"))


def extract_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The account list built from the billing export, stored as a headed text table and read back."""
    target = new_work_dir(spark, "extracted-accounts")
    write_headed_csv(acc.extract_accounts(BillingTables(spark, folder).table("billing_export")), target)
    return read_account_pairs(spark, target)


def append_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """A stored copy of the account list after appending the accounts of the billing export to it."""
    t = BillingTables(spark, folder)
    target = new_work_dir(spark, "account-list")
    append_account_list(t.table("account_list"), target)
    append_account_list(acc.accounts_for_append(acc.extract_accounts(t.table("billing_export"))), target)
    return spark.read.schema(ACCOUNT_LIST_SCHEMA).parquet(target)


def complete_account_list(spark: SparkSession, folder: str) -> DataFrame:
    """One name per account from all tables, stored as a dimension that enrichment accepts."""
    t = BillingTables(spark, folder)
    store = StageStore(spark, new_work_dir(spark, "complete-accounts"))
    store.write_dimension(acc.complete_account_list(conformed_rows(t.raw_layouts()), t.table("account_list"), t.table("billing_export")))
    dimension = spark.read.parquet(store.path("dimension"))
    check_dimension(dimension)
    return dimension


def repair_line_items(spark: SparkSession, folder: str) -> DataFrame:
    """Line items with missing invoice ids and product names filled in, stored by month for the rollup."""
    checkpoint_dir(spark)
    rows = repaired(BillingTables(spark, folder).line_items())
    store = StageStore(spark, new_work_dir(spark, "repaired-store"))
    store.write_partitions(rows, "line_items", ["tenant", "period"])
    return spark.read.schema(rows.schema).parquet(store.path("line_items")).select(*rows.columns)


def billing_run(spark: SparkSession, folder: str) -> DataFrame:
    """A full run into a fresh store; returns the stored invoice lines."""
    t = BillingTables(spark, folder)
    store = StageStore(spark, new_work_dir(spark, "billing-store"))
    return run.billing_run(store, t.raw_layouts(), t.table("account_list"))


def refresh_periods(spark: SparkSession, folder: str, periods: list[tuple[str, str]] | None = None) -> DataFrame:
    """Run once, then refresh named months (default: those holding restated or late files)."""
    t = BillingTables(spark, folder)
    if periods is None:
        late = late_files(spark, folder).select("tenant", "period").distinct()
        periods = [(r["tenant"], r["period"]) for r in late.collect()]
    store = StageStore(spark, new_work_dir(spark, "billing-store"))
    run.billing_run(store, t.raw_layouts(), t.table("account_list"))
    return run.refresh_periods(store, t.raw_layouts(), t.table("account_list"), periods)


def export_invoice_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines, written as one headed, sorted CSV table per tenant and month and read back."""
    lines = BillingTables(spark, folder).invoice_lines()
    target = new_work_dir(spark, "invoice-csv")
    run.export_invoice_csv(lines, target)
    return run.read_invoice_csv(spark, target).select(*lines.columns)


def late_file_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Months with late or restated files: invoiced total from staged files against all files."""
    t = BillingTables(spark, folder)
    checkpoint_dir(spark)
    dimension = t.dimension()
    dimension_rows = check_dimension(dimension)

    def invoice_totals(items: DataFrame) -> DataFrame:
        lines = invoice_lines(enrich_accounts(monthly_rollup(items), dimension, dimension_rows))
        return lines.groupBy("tenant", "period").agg(F.expr("CAST(coalesce(sum(total), 0) AS DECIMAL(28,10)) AS total"))

    return incremental.late_file_impact(
        t.raw_layouts(), t.table("staged_files"), t.table("finished_periods"), invoice_totals
    )

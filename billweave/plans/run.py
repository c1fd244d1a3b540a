"""Stored billing runs: raw files to invoice lines for every tenant, incrementally.

A run chains ingest, dimension, rollup, enrichment and invoices. Each stage
skips work whose output name is already recorded in the store's manifests:
a raw file by its staged name, a month by its month-file name, per tenant.
Invoices are always recomputed for every month. Lists of pending files and
months are small (one row per file or month) and decide which partitions a
stage reads and writes; line items never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billweave.functions import period_from_path
from billweave.operators.accounts import check_dimension, enrich_accounts, prepare_accounts
from billweave.operators.ingest import ingest_line_items
from billweave.operators import invoices as invoices_sql
from billweave.operators.invoices import invoice_lines
from billweave.operators.rollup import dropped_key_rows, monthly_rollup
from billweave.plans import incremental
from billweave.plans.store import StageStore, new_run_id
from billweave.sources.tree import read_report_tree, tree_files
from billweave.schema import INVOICE_KEYS, PERIOD, SOURCE_FILE, TENANT, InvoiceOptions
from billweave.session import BROADCAST_MAX_ROWS, checkpoint_dir


def _pairs(periods: DataFrame) -> list[tuple[str, str]]:
    """(tenant, period) pairs of a small month list, brought to the driver to plan partition reads."""
    return [(r[TENANT], r[PERIOD]) for r in periods.select(TENANT, PERIOD).distinct().collect()]


def _only_files(raw: DataFrame, files: DataFrame, count: int) -> DataFrame:
    """Raw rows of the listed files; the file list is broadcast when its counted size allows."""
    keys = files.select(TENANT, SOURCE_FILE).distinct()
    if count <= BROADCAST_MAX_ROWS:
        keys = F.broadcast(keys)
    return raw.join(keys, [TENANT, SOURCE_FILE], "left_semi")


def stage_files(store: StageStore, layouts: list[DataFrame], files: DataFrame, run_id: int) -> int:
    """Ingest the listed raw files into the store; returns how many files were staged."""
    count = files.count()
    if count == 0:
        return 0
    chosen = [_only_files(raw, files, count) for raw in layouts]
    items = ingest_line_items(chosen)
    store.write_partitions(items, "line_items", STAGE_KEYS["line_items"])
    store.record_staged(files.select(TENANT, SOURCE_FILE), run_id)
    return count


def record_periods(store: StageStore, periods: list[tuple[str, str]], stage: str) -> None:
    store.record_periods(store.spark.createDataFrame(periods, f"{TENANT} string, {PERIOD} string"), stage)


def rollup_periods(store: StageStore, periods: list[tuple[str, str]], null_keys: str = "drop") -> None:
    """Roll up the given months from the staged line items and record them.

    What a month loses for missing keys is stored beside its rollup.
    """
    if periods:
        items = store.stage_periods("line_items", periods)
        if null_keys == "drop":
            store.write_partitions(dropped_key_rows(items), "dropped_rows", STAGE_KEYS["dropped_rows"])
        store.write_partitions(monthly_rollup(items, null_keys), "rollup", STAGE_KEYS["rollup"])
        record_periods(store, periods, "rollup")


def enrich_periods(
    store: StageStore, dimension: DataFrame, periods: list[tuple[str, str]], dimension_rows: int | None = None
) -> None:
    """Attach account names to the given months of the rollup and record them."""
    if periods:
        enriched = enrich_accounts(store.stage_periods("rollup", periods), dimension, dimension_rows)
        store.write_partitions(enriched, "enriched", STAGE_KEYS["enriched"])
        record_periods(store, periods, "enriched")


def write_invoices(store: StageStore, options: InvoiceOptions) -> DataFrame:
    """Recompute the invoice lines of every month from the enriched stage, replacing all stored ones."""
    lines = invoice_lines(store.stage("enriched"), options)
    store.write_partitions(lines, "invoices", STAGE_KEYS["invoices"], whole=True)
    return store.stage("invoices")


def billing_run(
    store: StageStore,
    layouts: list[DataFrame],
    account_list: DataFrame,
    options: InvoiceOptions = InvoiceOptions(),
    files: DataFrame | None = None,
) -> DataFrame:
    """One incremental run over all raw files; returns the stored invoice lines.

    A run that stopped midway is resumed by running again: recorded files and
    months are skipped, the rest is done, and the result equals a full run.
    `files` lists the raw files (tenant, source_file, period, output_name,
    file_modified_at); without it the list is aggregated from the raw rows.
    The account dimension is checked first: if it maps an id to two names the
    run stops before writing anything.
    """
    checkpoint_dir(store.spark)
    dimension = prepare_accounts(account_list)
    dimension_rows = check_dimension(dimension)
    run_id = new_run_id()
    if files is None:
        files = incremental.raw_files(layouts)
    files = files.checkpoint()
    pending = incremental.pending_files(files, store.staged_manifest()).checkpoint()
    stage_files(store, layouts, pending, run_id)
    return _finish_run(store, files, dimension, dimension_rows, options)


def billing_run_from_tree(
    store: StageStore,
    root: str,
    account_list: DataFrame,
    tenant: str | None = None,
    options: InvoiceOptions = InvoiceOptions(),
) -> DataFrame:
    """An incremental run over a folder tree of report files, reading only new files.

    The file list comes from a listing that reads no content; only files whose
    staged name is not yet recorded are opened, so a run over a large history
    costs in proportion to what arrived since the last run.
    """
    checkpoint_dir(store.spark)
    dimension = prepare_accounts(account_list)
    dimension_rows = check_dimension(dimension)
    run_id = new_run_id()
    listed = tree_files(store.spark, root, tenant).checkpoint()
    pending = incremental.pending_files(listed, store.staged_manifest()).join(
        listed.select(TENANT, SOURCE_FILE, "path"), [TENANT, SOURCE_FILE]
    ).checkpoint()
    if not pending.isEmpty():
        layouts = read_report_tree(store.spark, root, tenant, only=pending.select("path"))
        stage_files(store, layouts, pending, run_id)
    return _finish_run(store, listed, dimension, dimension_rows, options)


def _finish_run(
    store: StageStore, files: DataFrame, dimension: DataFrame, dimension_rows: int, options: InvoiceOptions
) -> DataFrame:
    """Roll up, enrich and invoice what the manifests say is still to do."""
    periods = store.period_manifest()
    rollup_todo = _pairs(incremental.pending_rollup_periods(files, periods))
    rollup_periods(store, rollup_todo, options.null_keys)

    store.write_dimension(dimension)
    dimension = store.stage("dimension")

    periods = store.period_manifest()
    enrich_todo = _pairs(incremental.pending_enrich_periods(files, periods))
    enrich_periods(store, dimension, enrich_todo, dimension_rows)

    return write_invoices(store, options)


STAGE_KEYS = {
    "line_items": [TENANT, PERIOD, SOURCE_FILE],
    "dropped_rows": [TENANT, PERIOD],
    "rollup": [TENANT, PERIOD],
    "enriched": [TENANT, PERIOD],
    "invoices": [TENANT, PERIOD],
}


def refresh_periods(
    store: StageStore,
    layouts: list[DataFrame],
    account_list: DataFrame,
    periods: list[tuple[str, str]],
    options: InvoiceOptions = InvoiceOptions(),
) -> DataFrame:
    """Recompute named months end to end from all their raw rows, replacing their stages.

    The records of those months are removed before their data, and each is
    written again after its stage, so a refresh that stops midway leaves months
    that the next run finishes. Other months are neither read nor changed. A
    named month without raw rows ends with empty folders and no record, so its
    first file is picked up. Returns the new invoice lines of the named months.
    """
    spark = store.spark
    checkpoint_dir(spark)
    dimension = prepare_accounts(account_list)
    dimension_rows = check_dimension(dimension)
    named = spark.createDataFrame(periods, f"{TENANT} string, {PERIOD} string").distinct()
    # The named months come from a list held by the caller, so their size is known.
    months = F.broadcast(named)
    chosen = [
        raw.withColumn(PERIOD, period_from_path(F.col(SOURCE_FILE)))
        .join(months, [TENANT, PERIOD], "left_semi")
        .drop(PERIOD)
        for raw in layouts
    ]
    files = incremental.raw_files(chosen).checkpoint()
    items = ingest_line_items(chosen)
    store.forget_periods(named, ["line_items", "rollup", "enriched"])
    for stage in STAGE_KEYS:
        store.clear_periods(stage, periods, store.schema(stage))

    store.write_partitions(items, "line_items", STAGE_KEYS["line_items"])
    store.record_staged(files, new_run_id())
    with_files = _pairs(files)
    rollup_periods(store, with_files, options.null_keys)
    enrich_periods(store, dimension, with_files, dimension_rows)
    lines = invoice_lines(store.stage_periods("enriched", periods), options)
    store.write_partitions(lines, "invoices", STAGE_KEYS["invoices"])
    return store.stage_periods("invoices", periods)


def export_invoice_csv(lines: DataFrame, path: str, keys: list[str] = INVOICE_KEYS) -> None:
    """Write one headed CSV table per tenant and month, sorted by the invoice keys, nulls last.

    Rows are clustered by (tenant, period) so each month lands in one file,
    sorted within its task; months already written and not in `lines` stay.
    """
    ordered = lines.repartition(TENANT, PERIOD).sortWithinPartitions(
        TENANT, PERIOD, *[F.col(k).asc_nulls_last() for k in keys]
    )
    (
        ordered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("escape", '"')
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timeZone", "UTC")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy(TENANT, PERIOD)
        .csv(path)
    )


# Columns of an exported invoice table, in file order.
INVOICE_CSV_SCHEMA = T.StructType(
    [
        T.StructField("bill_invoice_id", T.StringType()),
        T.StructField("bill_payer_account_id", T.StringType()),
        T.StructField("bill_billing_period_start_date", T.TimestampType()),
        T.StructField("bill_billing_period_end_date", T.TimestampType()),
        T.StructField("line_item_usage_account_id", T.StringType()),
        T.StructField("usage_account_name", T.StringType()),
        T.StructField("product_product_name", T.StringType()),
        T.StructField("charges", T.DecimalType(28, 10)),
        T.StructField("discount_spp", T.DecimalType(28, 10)),
        T.StructField("credits", T.DecimalType(28, 10)),
        T.StructField("tax", T.DecimalType(28, 10)),
        T.StructField("total", T.DecimalType(28, 10)),
    ]
)


# Equivalent SQL (DuckDB dialect): invoice lines of the months that hold
# restated or late files, the months a refresh brings up to date.
REFRESHED_LATE_PERIODS_SQL = f"""WITH {invoices_sql.INVOICE_CTE},
{incremental.LATE_FILES_CTE}
SELECT * FROM invoice_lines WHERE (tenant, period) IN (SELECT tenant, period FROM late_files)"""


def read_invoice_csv(spark: SparkSession, path: str) -> DataFrame:
    """Exported invoice tables read back with their types; tenant and period come from the folders."""
    return (
        spark.read.schema(T.StructType([*INVOICE_CSV_SCHEMA.fields, T.StructField(TENANT, T.StringType()),
                                        T.StructField(PERIOD, T.StringType())]))
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timeZone", "UTC")
        .csv(path)
    )

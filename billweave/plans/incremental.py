"""What an incremental run still has to do, judged by output names only.

A raw file is done once its staged name is in the staged-files manifest; a
month is done for a stage once its month-file name is in the finished-periods
manifest. Nothing else is compared: a file changed after staging, or a late
file of a month already rolled up, is not picked up by a skip-existing run.
`late_files` lists exactly those, so they can be refreshed on purpose.

Every function is an anti- or semi-join of small tables: one row per raw
file or per month, never per line item.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billweave.functions import month_file, period_from_path, period_from_staged_name, staged_name
from billweave.operators.ingest import ingest_line_items
from billweave.schema import FILE_MODIFIED_AT, PERIOD, SOURCE_FILE, TENANT
from billweave.session import join_small
from billweave.sources.reports import report_files


def list_report_files(layouts: list[DataFrame]) -> DataFrame:
    """Each tenant's raw files in order, with staged name, row count and latest change.

    file_order numbers a tenant's files by period, then staged name. It is
    the number of files in the tenant's earlier months (a running sum over
    one row per month) plus the file's rank within its month, so no window
    ever holds more than one month's files or one tenant's months.
    """
    files = report_files(layouts).select(
        TENANT,
        SOURCE_FILE,
        period_from_path(F.col(SOURCE_FILE)).alias(PERIOD),
        staged_name(F.col(SOURCE_FILE)).alias("staged_name"),
        F.col("raw_rows").cast("long").alias("raw_rows"),
        FILE_MODIFIED_AT,
    )
    per_month = files.groupBy(TENANT, PERIOD).agg(F.count(F.lit(1)).alias("_files"))
    earlier = Window.partitionBy(TENANT).orderBy(PERIOD).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_month.select(TENANT, PERIOD, F.coalesce(F.sum("_files").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(TENANT, PERIOD).orderBy("staged_name")
    ordered = files.join(offsets, [TENANT, PERIOD]).withColumn(
        "file_order", (F.col("_offset") + F.row_number().over(within)).cast("long")
    )
    return ordered.select(TENANT, SOURCE_FILE, PERIOD, "staged_name", "file_order", "raw_rows", FILE_MODIFIED_AT)


def raw_files(layouts: list[DataFrame]) -> DataFrame:
    """Distinct raw files with period, staged name and latest change time."""
    return report_files(layouts).select(
        TENANT,
        SOURCE_FILE,
        period_from_path(F.col(SOURCE_FILE)).alias(PERIOD),
        staged_name(F.col(SOURCE_FILE)).alias("output_name"),
        FILE_MODIFIED_AT,
        "raw_rows",
    )


def raw_periods(files: DataFrame) -> DataFrame:
    """Distinct (tenant, period) of a file list, with the month-file name."""
    return files.select(TENANT, PERIOD).distinct().withColumn("month_file", month_file(F.col(PERIOD)))


def pending_files(files: DataFrame, staged: DataFrame) -> DataFrame:
    """Raw files whose staged name is not in the staged-files manifest of their tenant."""
    done = staged.select(TENANT, "output_name").distinct()
    return files.join(done, [TENANT, "output_name"], "left_anti").select(
        TENANT, SOURCE_FILE, "output_name", PERIOD
    )


def _finished(periods: DataFrame, stage: str) -> DataFrame:
    return periods.where(F.col("stage") == stage).select(TENANT, F.col("output_name").alias("month_file")).distinct()


def pending_rollup_periods(files: DataFrame, periods: DataFrame) -> DataFrame:
    """Months with raw files but no finished rollup."""
    return raw_periods(files).join(_finished(periods, "rollup"), [TENANT, "month_file"], "left_anti").select(
        TENANT, PERIOD, "month_file"
    )


def pending_enrich_periods(files: DataFrame, periods: DataFrame) -> DataFrame:
    """Months that have or will have a rollup but no enriched output."""
    rolled = periods.where(F.col("stage") == "rollup").select(TENANT, PERIOD)
    candidates = raw_periods(files).select(TENANT, PERIOD).unionByName(rolled).distinct()
    candidates = candidates.withColumn("month_file", month_file(F.col(PERIOD)))
    return candidates.join(_finished(periods, "enriched"), [TENANT, "month_file"], "left_anti").select(
        TENANT, PERIOD, "month_file"
    )


def late_files(files: DataFrame, staged: DataFrame, periods: DataFrame) -> DataFrame:
    """Raw files a skip-existing run will never bring in.

    'restated': staged, but changed after the latest staging of that name.
    'late_for_rollup': not staged, and its month's rollup was written before
    the file last changed.
    """
    staged_at = staged.groupBy(TENANT, "output_name").agg(F.max("written_at").alias("_staged_at"))
    rolled_at = (
        periods.where(F.col("stage") == "rollup")
        .groupBy(TENANT, F.col("output_name").alias("month_file"))
        .agg(F.min("written_at").alias("_rolled_at"))
    )
    f = files.withColumn("month_file", month_file(F.col(PERIOD)))
    joined = f.join(staged_at, [TENANT, "output_name"], "left").join(rolled_at, [TENANT, "month_file"], "left")
    reason = (
        F.when(
            F.col("_staged_at").isNotNull() & (F.col(FILE_MODIFIED_AT) > F.col("_staged_at")), F.lit("restated")
        )
        .when(
            F.col("_staged_at").isNull()
            & F.col("_rolled_at").isNotNull()
            & (F.col("_rolled_at") < F.col(FILE_MODIFIED_AT)),
            F.lit("late_for_rollup"),
        )
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(TENANT, SOURCE_FILE, PERIOD, FILE_MODIFIED_AT, "reason")
    )


def month_file_names(staged: DataFrame) -> DataFrame:
    """Staged file names mapped to their month and month-file name; fails on names that do not fit."""
    # The check stands in a filter, which runs even where the month isn't asked for.
    fits = period_from_staged_name(F.col("output_name")).isNotNull()
    names = staged.select(TENANT, "output_name").distinct().where(fits)
    return names.select(
        TENANT,
        "output_name",
        period_from_staged_name(F.col("output_name")).alias(PERIOD),
    ).withColumn("month_file", month_file(F.col(PERIOD)))


def resume_plan(files: DataFrame, staged: DataFrame, periods: DataFrame) -> DataFrame:
    """The work a resumed run does: one row per (tenant, period, stage, output name).

    Stages are 'staged' (one row per pending raw file), 'rollup' and
    'enriched' (one row per pending month) and 'invoices' (every month, as
    invoices are always recomputed).
    """
    staged_work = pending_files(files, staged).select(
        TENANT, PERIOD, F.lit("staged").alias("stage"), "output_name"
    )
    rollup_work = pending_rollup_periods(files, periods).select(
        TENANT, PERIOD, F.lit("rollup").alias("stage"), F.col("month_file").alias("output_name")
    )
    enrich_work = pending_enrich_periods(files, periods).select(
        TENANT, PERIOD, F.lit("enriched").alias("stage"), F.col("month_file").alias("output_name")
    )
    invoice_work = raw_periods(files).select(
        TENANT, PERIOD, F.lit("invoices").alias("stage"), F.col("month_file").alias("output_name")
    )
    return staged_work.unionByName(rollup_work).unionByName(enrich_work).unionByName(invoice_work)


# Equivalent SQL (DuckDB dialect) over the raw tables and the earlier-run records
# `staged_files` and `finished_periods`.
_PATH_RE = r"(?:^|/)year=(\d+)/month=(\d+)/([^/]+)$"
_PERIOD_SQL = (
    f"lpad(regexp_extract(source_file, '{_PATH_RE}', 1), 4, '0') || '_' || "
    f"lpad(regexp_extract(source_file, '{_PATH_RE}', 2), 2, '0')"
)
_STAGED_NAME_SQL = (
    f"{_PERIOD_SQL} || '_' || replace(regexp_extract(source_file, '{_PATH_RE}', 3), '.snappy.parquet', '.csv')"
)

FILES_CTE = f"""files AS (
    SELECT tenant, source_file, {_PERIOD_SQL} AS period, {_STAGED_NAME_SQL} AS output_name,
           max(file_modified_at) AS file_modified_at, count(*) AS raw_rows
    FROM (SELECT tenant, source_file, file_modified_at FROM cur_lines
          UNION ALL SELECT tenant, source_file, file_modified_at FROM cur_lines_legacy)
    GROUP BY tenant, source_file
)"""

LIST_REPORT_FILES_SQL = f"""WITH {FILES_CTE}
SELECT tenant, source_file, period, output_name AS staged_name,
       row_number() OVER (PARTITION BY tenant ORDER BY period, output_name) AS file_order,
       raw_rows, file_modified_at
FROM files"""

MONTH_FILE_NAMES_SQL = """
SELECT DISTINCT tenant, output_name,
       regexp_extract(output_name, '^(\\d{4}_\\d{2})_[A-Za-z-]*\\d{5}\\.csv', 1, 'i') AS period,
       regexp_extract(output_name, '^(\\d{4}_\\d{2})_[A-Za-z-]*\\d{5}\\.csv', 1, 'i') || '_CUR.csv' AS month_file
FROM staged_files"""

PENDING_FILES_SQL = f"""WITH {FILES_CTE}
SELECT tenant, source_file, output_name, period FROM files f
WHERE NOT EXISTS (SELECT 1 FROM staged_files s WHERE s.tenant = f.tenant AND s.output_name = f.output_name)"""

PENDING_ROLLUP_PERIODS_SQL = f"""WITH {FILES_CTE}
SELECT DISTINCT tenant, period, period || '_CUR.csv' AS month_file FROM files f
WHERE NOT EXISTS (SELECT 1 FROM finished_periods p
                  WHERE p.tenant = f.tenant AND p.stage = 'rollup' AND p.output_name = f.period || '_CUR.csv')"""

PENDING_ENRICH_PERIODS_SQL = f"""WITH {FILES_CTE},
candidates AS (
    SELECT tenant, period FROM files
    UNION SELECT tenant, period FROM finished_periods WHERE stage = 'rollup'
)
SELECT tenant, period, period || '_CUR.csv' AS month_file FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM finished_periods p
                  WHERE p.tenant = c.tenant AND p.stage = 'enriched' AND p.output_name = c.period || '_CUR.csv')"""

LATE_FILES_CTE = f"""{FILES_CTE},
staged_at AS (SELECT tenant, output_name, max(written_at) AS at FROM staged_files GROUP BY ALL),
rolled_at AS (SELECT tenant, output_name AS month_file, min(written_at) AS at
              FROM finished_periods WHERE stage = 'rollup' GROUP BY ALL),
judged AS (
    SELECT f.tenant, f.source_file, f.period, f.file_modified_at,
           CASE WHEN s.at IS NOT NULL AND f.file_modified_at > s.at THEN 'restated'
                WHEN s.at IS NULL AND r.at IS NOT NULL AND r.at < f.file_modified_at THEN 'late_for_rollup'
           END AS reason
    FROM files f
    LEFT JOIN staged_at s ON s.tenant = f.tenant AND s.output_name = f.output_name
    LEFT JOIN rolled_at r ON r.tenant = f.tenant AND r.month_file = f.period || '_CUR.csv'
),
late_files AS (SELECT * FROM judged WHERE reason IS NOT NULL)"""

LATE_FILES_SQL = f"WITH {LATE_FILES_CTE}\nSELECT * FROM late_files"

RESUME_PLAN_SQL = f"""WITH {FILES_CTE},
rollup_done AS (SELECT tenant, output_name FROM finished_periods WHERE stage = 'rollup'),
enriched_done AS (SELECT tenant, output_name FROM finished_periods WHERE stage = 'enriched'),
months AS (SELECT DISTINCT tenant, period FROM files),
enrich_candidates AS (
    SELECT tenant, period FROM months
    UNION SELECT tenant, period FROM finished_periods WHERE stage = 'rollup'
)
SELECT tenant, period, 'staged' AS stage, output_name FROM files f
WHERE NOT EXISTS (SELECT 1 FROM staged_files s WHERE s.tenant = f.tenant AND s.output_name = f.output_name)
UNION ALL
SELECT tenant, period, 'rollup', period || '_CUR.csv' FROM months m
WHERE NOT EXISTS (SELECT 1 FROM rollup_done d WHERE d.tenant = m.tenant AND d.output_name = m.period || '_CUR.csv')
UNION ALL
SELECT tenant, period, 'enriched', period || '_CUR.csv' FROM enrich_candidates c
WHERE NOT EXISTS (SELECT 1 FROM enriched_done d WHERE d.tenant = c.tenant AND d.output_name = c.period || '_CUR.csv')
UNION ALL
SELECT tenant, period, 'invoices', period || '_CUR.csv' FROM months"""


def late_file_impact(
    layouts: list[DataFrame],
    staged: DataFrame,
    periods: DataFrame,
    invoice_totals: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """For months holding late or restated files: what their invoices miss until refreshed.

    Per (tenant, period) with at least one late or restated file: how many of
    each, the invoiced total from the files recorded as staged (what a
    skip-existing run has taken, with their current content) and from all
    raw files of the month, and the difference. `invoice_totals` turns line
    items into (tenant, period, total) rows, so both totals come from the
    same invoice rules. The affected months are ingested once, and their line
    items stored in the checkpoint folder feed both totals.
    """
    files = raw_files(layouts).checkpoint()
    late = late_files(files, staged, periods)
    months = late.groupBy(TENANT, PERIOD).agg(
        F.count_if(F.col("reason") == "late_for_rollup").alias("late_files"),
        F.count_if(F.col("reason") == "restated").alias("restated_files"),
    )
    month_keys = months.select(TENANT, PERIOD)
    affected = files.join(month_keys, [TENANT, PERIOD], "left_semi").checkpoint()
    staged_names = staged.select(TENANT, "output_name").distinct()
    staged_files = affected.join(staged_names, [TENANT, "output_name"], "left_semi")

    def of_files(rows: DataFrame, file_list: DataFrame) -> DataFrame:
        return join_small(rows, file_list.select(TENANT, SOURCE_FILE), [TENANT, SOURCE_FILE], "left_semi")

    items = ingest_line_items([of_files(raw, affected) for raw in layouts]).checkpoint()
    money = "decimal(28,10)"
    before = invoice_totals(of_files(items, staged_files)).select(TENANT, PERIOD, F.col("total").alias("total_staged"))
    after = invoice_totals(items).select(TENANT, PERIOD, F.col("total").alias("total_all"))
    out = months.join(before, [TENANT, PERIOD], "left").join(after, [TENANT, PERIOD], "left")
    return out.select(
        TENANT,
        PERIOD,
        F.col("late_files").cast("long").alias("late_files"),
        F.col("restated_files").cast("long").alias("restated_files"),
        F.coalesce("total_staged", F.lit(0)).cast(money).alias("total_staged"),
        F.coalesce("total_all", F.lit(0)).cast(money).alias("total_all"),
        (F.coalesce("total_all", F.lit(0)) - F.coalesce("total_staged", F.lit(0))).cast(money).alias("difference"),
    )

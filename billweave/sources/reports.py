"""Raw usage-report rows: reading them and exposing their file and month.

A raw row always carries `tenant`, `source_file` (the report path below the
tenant's root, 'year=YYYY/month=M/NAME.snappy.parquet') and
`file_modified_at`. Reports come in more than one layout; each layout is read
as its own DataFrame with its own schema, because one scan cannot hold an id
column that is an integer in one file and text in another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billweave.functions import period_from_path
from billweave.schema import (
    ACCOUNT_ID_COLUMNS,
    FILE_MODIFIED_AT,
    PERIOD,
    RAW_REPORT_SCHEMA,
    SOURCE_FILE,
    TENANT,
)

RAW_COLUMNS = [*[f.name for f in RAW_REPORT_SCHEMA.fields], TENANT, SOURCE_FILE, FILE_MODIFIED_AT]


def _as_current_layout(raw: DataFrame) -> DataFrame:
    """Columns of the current layout by name; absent ones null, ids as plain text."""
    present = set(raw.columns)
    cols: list[Column] = []
    for f in RAW_REPORT_SCHEMA.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.name in ACCOUNT_ID_COLUMNS:
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    cols += [F.col(TENANT), F.col(SOURCE_FILE), F.col(FILE_MODIFIED_AT).cast(T.TimestampType())]
    return raw.select(*cols)


def scan_raw_reports(layouts: list[DataFrame]) -> DataFrame:
    """Every raw row of every layout as one table, with its billing month.

    Nothing is removed or defaulted: columns a layout lacks are null, legacy
    integer account ids become unpadded decimal text.
    """
    out = None
    for raw in layouts:
        conformed = _as_current_layout(raw)
        out = conformed if out is None else out.unionByName(conformed)
    if out is None:
        raise ValueError("no raw report layout given")
    return out.withColumn(PERIOD, period_from_path(F.col(SOURCE_FILE)))


def report_files(layouts: list[DataFrame]) -> DataFrame:
    """Distinct (tenant, source_file) with the file's raw row count and latest change.

    Only the three path columns are read, so the scan prunes every report column.
    """
    out = None
    for raw in layouts:
        part = raw.groupBy(TENANT, SOURCE_FILE).agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.max(FILE_MODIFIED_AT).alias(FILE_MODIFIED_AT),
        )
        out = part if out is None else out.unionByName(part)
    # A file belongs to one layout, but sum again in case a name repeats across tables.
    return out.groupBy(TENANT, SOURCE_FILE).agg(
        F.sum("raw_rows").alias("raw_rows"), F.max(FILE_MODIFIED_AT).alias(FILE_MODIFIED_AT)
    )


def report_periods(layouts: list[DataFrame]) -> DataFrame:
    """Distinct (tenant, period) that have at least one raw file, with the first and last path of each.

    Rows are merged to files first, so the month of a path is worked out once per file.
    """
    out = None
    for raw in layouts:
        part = raw.select(TENANT, SOURCE_FILE).distinct()
        out = part if out is None else out.unionByName(part)
    return out.groupBy(TENANT, period_from_path(F.col(SOURCE_FILE)).alias(PERIOD)).agg(
        F.min(SOURCE_FILE).alias("first_path"), F.max(SOURCE_FILE).alias("last_path")
    )


def _period_order(period: Column) -> Column:
    """Numeric order of a 'yyyy_MM' period: month 2 before month 10."""
    return F.split(period, "_")[0].cast("int") * 100 + F.split(period, "_")[1].cast("int")


def resolve_period(layouts: list[DataFrame], tenant: str, period: str) -> tuple[str | None, tuple[str, str] | None]:
    """A 'yyyy_MM' period, or the tenant's first or last one for 'first' and 'last'.

    For 'first' and 'last' the first and last path of the month's files come with it.
    Only the tenant's distinct periods are aggregated; one row reaches the driver.
    """
    if period not in ("first", "last"):
        return period, None
    periods = report_periods(layouts).where(F.col(TENANT) == tenant)
    pick = F.min if period == "first" else F.max
    month = F.struct(_period_order(F.col(PERIOD)).alias("o"), PERIOD, "first_path", "last_path")
    found = periods.agg(pick(month).alias("p")).first()["p"]
    if found is None or found[PERIOD] is None:
        return None, None
    return found[PERIOD], (found["first_path"], found["last_path"])


def scan_period(layouts: list[DataFrame], tenant: str, period: str, source_file: str | None = None) -> DataFrame:
    """Raw rows of one tenant's month ('yyyy_MM', 'first' or 'last'), repeats included.

    With `source_file`, only the rows of that one report file of the month.
    """
    chosen, paths = resolve_period(layouts, tenant, period)
    rows = scan_raw_reports(layouts).where(F.col(TENANT) == tenant)
    if source_file is not None:
        rows = rows.where(F.col(SOURCE_FILE) == source_file)
    if chosen is None:
        return rows.where(F.lit(False))
    if paths is not None:
        # Unlike the month, the path is a stored column, so the scan can skip what lies outside.
        rows = rows.where(F.col(SOURCE_FILE).between(*paths))
    return rows.where(F.col(PERIOD) == chosen)


DEFAULT_FILE_PATTERN = r"^year=(\d{4})/month=(\d{1,2})/CUR-\d{5}\.snappy\.parquet$"


def files_by_pattern(layouts: list[DataFrame], pattern: str = DEFAULT_FILE_PATTERN) -> DataFrame:
    """Raw rows of files whose whole path matches `pattern`, with the year and month it captures.

    The pattern has two groups, year then month, and is matched case-sensitively.
    """
    out = None
    for raw in layouts:
        part = raw.select(
            TENANT, SOURCE_FILE, "identity_line_item_id", F.col("line_item_unblended_cost").cast("double")
        )
        out = part if out is None else out.unionByName(part)
    src = F.col(SOURCE_FILE)
    pattern = rf"\A(?:{pattern})\z"
    return out.where(src.rlike(pattern)).select(
        TENANT,
        SOURCE_FILE,
        F.regexp_extract(src, pattern, 1).cast("int").alias("year"),
        F.regexp_extract(src, pattern, 2).cast("int").alias("month"),
        "identity_line_item_id",
        "line_item_unblended_cost",
    )


def select_columns_like(raw: DataFrame, text: str = "cost") -> DataFrame:
    """The raw table projected onto the columns whose names contain `text`, case ignored."""
    chosen = [c for c in raw.columns if text.lower() in c.lower()]
    return raw.select(*chosen)


# Equivalent SQL (DuckDB dialect) over the raw tables `cur_lines` and `cur_lines_legacy`.
_PATH_RE = r"(?:^|/)year=(\d+)/month=(\d+)/([^/]+)$"
PERIOD_SQL = (
    f"lpad(regexp_extract(source_file, '{_PATH_RE}', 1), 4, '0') || '_' || "
    f"lpad(regexp_extract(source_file, '{_PATH_RE}', 2), 2, '0')"
)


def _legacy_raw_sql(c: str) -> str:
    legacy_absent = {
        "bill_invoicing_entity": "VARCHAR",
        "product_from_region_code": "VARCHAR",
        "discount_spp_discount": "DOUBLE",
        "discount_total_discount": "DOUBLE",
    }
    if c in legacy_absent:
        return f"CAST(NULL AS {legacy_absent[c]}) AS {c}"
    if c in ACCOUNT_ID_COLUMNS:
        return f"CAST({c} AS VARCHAR) AS {c}"
    return c


RAW_ROWS_CTE = f"""raw_rows AS (
    SELECT *, {PERIOD_SQL} AS period FROM (
        SELECT {", ".join(RAW_COLUMNS)} FROM cur_lines
        UNION ALL
        SELECT {", ".join(_legacy_raw_sql(c) for c in RAW_COLUMNS)} FROM cur_lines_legacy
    )
)"""

SCAN_RAW_REPORTS_SQL = f"WITH {RAW_ROWS_CTE}\nSELECT * FROM raw_rows"

SCAN_PERIOD_SQL = f"""WITH {RAW_ROWS_CTE}
SELECT * FROM raw_rows
WHERE tenant = 'orion'
  AND period = (SELECT max(period) FROM raw_rows WHERE tenant = 'orion')"""

FILES_BY_PATTERN_SQL = f"""
SELECT tenant, source_file,
       CAST(regexp_extract(source_file, '{DEFAULT_FILE_PATTERN}', 1) AS INTEGER) AS year,
       CAST(regexp_extract(source_file, '{DEFAULT_FILE_PATTERN}', 2) AS INTEGER) AS month,
       identity_line_item_id, line_item_unblended_cost
FROM (SELECT tenant, source_file, identity_line_item_id, line_item_unblended_cost FROM cur_lines
      UNION ALL
      SELECT tenant, source_file, identity_line_item_id, line_item_unblended_cost FROM cur_lines_legacy)
WHERE regexp_full_match(source_file, '{DEFAULT_FILE_PATTERN}')"""

SELECT_COLUMNS_LIKE_SQL = "SELECT line_item_unblended_cost, line_item_blended_cost FROM cur_lines"

"""Ingest: raw usage-report rows of any layout to clean line items.

The steps, in the order that changes results:

1. Keep the configured columns (`KEPT_COLUMNS` unless others are named). A discount column the layout lacks becomes
   0, any other absent column the text 'missing'; nulls in present columns
   stay. A layout without the cost or a billing date cannot be conformed.
2. Remove exact repeats within each (tenant, source_file), over the kept
   columns as read. Copies in another file stay.
3. Pad account ids to 12 characters, turn NaN money into null and type money
   as decimal. The billing month comes from the file path.

All layouts are unioned before step 2, so the whole ingest is one shuffle.
Identical rows are merged by the partial aggregation before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billweave.functions.sql import literal, pad_account_id_sql, period_from_path_sql, q, to_money_sql
from billweave.schema import (
    ACCOUNT_ID_COLUMNS,
    DISCOUNT_COLUMNS,
    KEPT_COLUMNS,
    MISSING_TEXT,
    MONEY_COLUMNS,
    PERIOD,
    REQUIRED_COLUMNS,
    SOURCE_FILE,
    TENANT,
    kept_type,
)


def conform_layout(raw: DataFrame, kept: list[str] = KEPT_COLUMNS) -> DataFrame:
    """Project one raw layout onto (tenant, source_file, kept columns), defaulting absent ones.

    Values keep their stored meaning; integer account ids become decimal text so
    layouts can be unioned (the cast is one-to-one, so repeats stay repeats).
    """
    unkept = [c for c in REQUIRED_COLUMNS if c not in kept]
    if unkept:
        raise ValueError(f"kept columns lack required ones: {unkept}")
    present = set(raw.columns)
    absent_required = [c for c in REQUIRED_COLUMNS if c not in present]
    if absent_required:
        raise ValueError(f"raw report layout lacks required columns: {absent_required}")
    exprs = [q(TENANT), q(SOURCE_FILE)]
    for c in kept:
        if c in present:
            if c in ACCOUNT_ID_COLUMNS:
                value = f"CAST({q(c)} AS STRING)"
            elif c in MONEY_COLUMNS or c == "line_item_usage_amount":
                value = f"CAST({q(c)} AS DOUBLE)"
            else:
                value = f"CAST({q(c)} AS {kept_type(c).simpleString().upper()})"
        elif c in DISCOUNT_COLUMNS:
            value = "CAST(0 AS DOUBLE)"
        elif kept_type(c) != T.StringType():
            value = f"CAST(NULL AS {kept_type(c).simpleString().upper()})"
        else:
            value = literal(MISSING_TEXT)
        exprs.append(f"{value} AS {q(c)}")
    return raw.selectExpr(*exprs)


def dedup_within_file(rows: DataFrame, kept: list[str] = KEPT_COLUMNS) -> DataFrame:
    """One row per distinct row within each (tenant, source_file); nulls equal."""
    return rows.dropDuplicates([TENANT, SOURCE_FILE, *kept])


def finish_line_items(rows: DataFrame, kept: list[str] = KEPT_COLUMNS) -> DataFrame:
    """Pad account ids, type money (NaN as null) and add the billing month."""
    exprs = [q(TENANT), q(SOURCE_FILE), f"{period_from_path_sql(q(SOURCE_FILE))} AS {q(PERIOD)}"]
    for c in kept:
        if c in ACCOUNT_ID_COLUMNS:
            exprs.append(f"{pad_account_id_sql(q(c))} AS {q(c)}")
        elif c in MONEY_COLUMNS:
            exprs.append(f"{to_money_sql(q(c))} AS {q(c)}")
        else:
            exprs.append(f"CAST({q(c)} AS {kept_type(c).simpleString().upper()}) AS {q(c)}")
    return rows.selectExpr(*exprs)


def conformed_rows(layouts: list[DataFrame], kept: list[str] = KEPT_COLUMNS) -> DataFrame:
    """All layouts conformed and unioned, before deduplication."""
    out = None
    for raw in layouts:
        part = conform_layout(raw, kept)
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no raw report layout given")
    return out


def ingest_line_items(layouts: list[DataFrame], kept: list[str] = KEPT_COLUMNS) -> DataFrame:
    """Clean line items from raw rows of one or more layouts, with the `kept` report columns.

    Rows that differ only in columns that aren't kept are repeats.
    """
    return finish_line_items(dedup_within_file(conformed_rows(layouts, kept), kept), kept)


def ingest_counts(layouts: list[DataFrame]) -> DataFrame:
    """Per raw file: report width, raw rows, rows kept by ingest and repeats dropped.

    Width counts report columns, not the tenant, file and change-time columns.
    The repeat count comes from the same grouping ingest uses, so it is one
    shuffle over the kept columns and one small one per file.
    """
    out = None
    for raw in layouts:
        width = len([c for c in raw.columns if c not in (TENANT, SOURCE_FILE, "file_modified_at")])
        part = (
            conform_layout(raw)
            .groupBy(TENANT, SOURCE_FILE, *KEPT_COLUMNS)
            .count()
            .groupBy(TENANT, SOURCE_FILE)
            .agg(F.sum("count").alias("raw_rows"), F.count(F.lit(1)).alias("kept_rows"))
            .withColumn("raw_columns", F.lit(width))
        )
        out = part if out is None else out.unionByName(part)
    return out.select(
        TENANT,
        SOURCE_FILE,
        F.col("raw_columns").cast("int").alias("raw_columns"),
        F.col("raw_rows").cast("long").alias("raw_rows"),
        F.col("kept_rows").cast("long").alias("kept_rows"),
        (F.col("raw_rows") - F.col("kept_rows")).cast("long").alias("duplicates_dropped"),
    )


# Copies of one row are written out in chunks of this many, each chunk in its own task.
COPY_CHUNK = 100_000


def duplicate_line_items(raw: DataFrame) -> DataFrame:
    """Every copy of each raw row that occurs more than once, with the group's size.

    Rows are compared on all columns (nulls equal, NaN equal to NaN). Copies are
    counted by an aggregation, which merges them before the shuffle, so even
    one row repeated across a third of the table costs one counter. The copies
    are then regenerated in chunks spread over tasks, never as one array.
    """
    cols = raw.columns
    copies = F.col("copies")
    counted = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(copies > 1)
    chunks = counted.select(
        *cols,
        "copies",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((copies - 1) / COPY_CHUNK))).alias("_chunk"),
    ).repartition("_chunk", *cols)
    in_chunk = F.least(F.lit(COPY_CHUNK).cast("long"), copies - F.col("_chunk") * COPY_CHUNK)
    return chunks.select(
        *cols, "copies", F.explode(F.array_repeat(F.lit(True), in_chunk.cast("int"))).alias("_copy")
    ).drop("_copy")


def lines_by_item_types(line_items: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Line items whose item type is exactly one of `types`; null types never match."""
    types = types if types is not None else ["Tax", "Usage", "Fee"]
    return line_items.where(F.col("line_item_line_item_type").isin(*types))


def filter_equals(rows: DataFrame, conditions: dict[str, object]) -> DataFrame:
    """Rows where every named column equals its value exactly; nulls never match."""
    out = rows
    for c, v in conditions.items():
        out = out.where(F.col(c) == F.lit(v))
    return out


def distinct_values(rows: DataFrame, column: str = "line_item_line_item_type") -> DataFrame:
    """Distinct values of one column, null included once when present."""
    return rows.select(F.col(column).alias("value")).distinct()


def select_rename(rows: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the columns named in `mapping`, renamed to its values, in its order."""
    return rows.selectExpr(*[f"`{old}` AS `{new}`" for old, new in mapping.items()])


def drop_incomplete_rows(rows: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no null in any column of `subset` (all columns when not given)."""
    return rows.dropna(how="any", subset=subset)


def sort_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows sorted ascending by `keys`, nulls last (a range-partitioned global sort)."""
    return rows.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def union_tables(tables: list[DataFrame]) -> DataFrame:
    """Tables stacked by column name; a column one table lacks is null in its rows."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


HEAD_TIEBREAK = [TENANT, SOURCE_FILE, "identity_line_item_id", "line_item_usage_start_date"]


def head_rows(
    rows: DataFrame,
    n: int = 20,
    offset: int = 0,
    order: list[str] | None = None,
) -> DataFrame:
    """The rows ranked offset+1 to offset+n by `order` (ascending, nulls last).

    Ties are broken by tenant, source file, line item id and usage start. Spark
    plans an ordered limit as a per-partition top-k followed by a merge, so no
    full sort of the table takes place.
    """
    order = order if order is not None else ["bill_payer_account_id", "line_item_unblended_cost"]
    keys = [F.col(c).asc_nulls_last() for c in [*order, *HEAD_TIEBREAK]]
    ordered = rows.orderBy(*keys)
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(n)


# Equivalent SQL (DuckDB dialect) for the line items, over the raw tables
# `cur_lines` and `cur_lines_legacy`. Other equivalent queries build on the
# `line_items` common table expression.
_PATH_RE = r"(?:^|/)year=(\d+)/month=(\d+)/([^/]+)$"
_ID_SQL = "CASE WHEN {c} IS NULL THEN '00000missing' ELSE lpad({c}, CAST(greatest(12, length({c})) AS INTEGER), '0') END"
_MONEY_SQL = "CAST(CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS DECIMAL(28,10))"


def _legacy_column_sql(c: str) -> str:
    if c in ("bill_invoicing_entity", "product_from_region_code"):
        return f"'missing' AS {c}"
    if c in DISCOUNT_COLUMNS:
        return f"CAST(0 AS DOUBLE) AS {c}"
    if c in ACCOUNT_ID_COLUMNS:
        return f"CAST({c} AS VARCHAR) AS {c}"
    return c


def _finished_column_sql(c: str) -> str:
    if c in ACCOUNT_ID_COLUMNS:
        return _ID_SQL.format(c=c) + f" AS {c}"
    if c in MONEY_COLUMNS:
        return _MONEY_SQL.format(c=c) + f" AS {c}"
    return c


PERIOD_SQL = (
    f"lpad(regexp_extract(source_file, '{_PATH_RE}', 1), 4, '0') || '_' || "
    f"lpad(regexp_extract(source_file, '{_PATH_RE}', 2), 2, '0')"
)

def line_items_cte(kept: list[str]) -> str:
    """DuckDB common table expressions up to `line_items`, with the `kept` columns."""
    current = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" if c in ACCOUNT_ID_COLUMNS else c for c in kept)
    return f"""
raw_kept AS (
    SELECT tenant, source_file, {current}
    FROM cur_lines
    UNION ALL
    SELECT tenant, source_file, {", ".join(_legacy_column_sql(c) for c in kept)}
    FROM cur_lines_legacy
),
deduped AS (SELECT DISTINCT * FROM raw_kept),
line_items AS (
    SELECT tenant, source_file, {PERIOD_SQL} AS period,
           {", ".join(_finished_column_sql(c) for c in kept)}
    FROM deduped
)"""


LINE_ITEMS_CTE = line_items_cte(KEPT_COLUMNS)

LINE_ITEMS_SQL = f"WITH {LINE_ITEMS_CTE}\nSELECT * FROM line_items"

INGEST_COUNTS_SQL = f"""
WITH kept AS (
    SELECT tenant, source_file, 31 AS raw_columns, {", ".join(KEPT_COLUMNS)} FROM cur_lines
    UNION ALL
    SELECT tenant, source_file, 27 AS raw_columns, {", ".join(_legacy_column_sql(c) for c in KEPT_COLUMNS)}
    FROM cur_lines_legacy
),
per_row AS (
    SELECT tenant, source_file, raw_columns, count(*) AS n FROM kept
    GROUP BY tenant, source_file, raw_columns, {", ".join(KEPT_COLUMNS)}
)
SELECT tenant, source_file, CAST(raw_columns AS INTEGER) AS raw_columns,
       CAST(sum(n) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS kept_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS duplicates_dropped
FROM per_row GROUP BY tenant, source_file, raw_columns"""

DUPLICATE_LINE_ITEMS_SQL = """
WITH grouped AS (SELECT *, count(*) AS copies FROM cur_lines GROUP BY ALL HAVING count(*) > 1),
copies AS (SELECT *, unnest(range(copies)) AS copy_number FROM grouped)
SELECT * EXCLUDE (copy_number) FROM copies"""

LINES_BY_ITEM_TYPES_SQL = f"""WITH {LINE_ITEMS_CTE}
SELECT * FROM line_items WHERE line_item_line_item_type IN ('Tax', 'Usage', 'Fee')"""

DISTINCT_VALUES_SQL = f"""WITH {LINE_ITEMS_CTE}
SELECT DISTINCT line_item_line_item_type AS value FROM line_items"""

HEAD_ROWS_SQL = f"""WITH {LINE_ITEMS_CTE}
SELECT * FROM line_items
ORDER BY bill_payer_account_id ASC NULLS LAST, line_item_unblended_cost ASC NULLS LAST,
         tenant ASC NULLS LAST, source_file ASC NULLS LAST, identity_line_item_id ASC NULLS LAST,
         line_item_usage_start_date ASC NULLS LAST
LIMIT 20"""

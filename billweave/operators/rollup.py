"""Monthly rollup: line items summed per month over the twelve rollup keys.

A text key that is empty or an NA-like token counts as missing, and a row
with any missing key is left out (and counted by `dropped_key_rows`). The grouping includes tenant
and month, so months and tenants never mix. Spark aggregates partially before
the shuffle, so a hot account costs one partial row per task and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billweave.functions import null_if_token
from billweave.functions.sql import is_token_or_null_sql, q
from billweave.functions.sql import money_sum_sql as money_sum_expr
from billweave.operators import ingest
from billweave.schema import (
    ACCOUNT_ID_COLUMNS,
    COST,
    MONEY_COLUMNS,
    NULL_TOKENS,
    PERIOD,
    ROLLUP_KEYS,
    ROLLUP_TEXT_KEYS,
    TENANT,
)


def _checks_tokens(column: str) -> bool:
    """Whether NA-like tokens count as missing for this key.

    Account ids are padded to at least 12 characters at ingest, so they are
    never null and never equal a token; they are checked for null only.
    """
    return (column in ROLLUP_TEXT_KEYS and column not in ACCOUNT_ID_COLUMNS) or column == "usage_account_name"


def key_missing_sql(column: str) -> str:
    """SQL text: true when a key value counts as missing (null, or for text an NA-like token).

    A surviving row's keys are unchanged, so no rewriting of values is needed.
    """
    return is_token_or_null_sql(q(column)) if _checks_tokens(column) else f"{q(column)} IS NULL"


def any_missing_sql(columns: list[str]) -> str:
    """SQL text: true when any of the key columns counts as missing."""
    return "(" + " OR ".join(key_missing_sql(c) for c in columns) + ")"


def key_missing(column: str) -> Column:
    """True when a key value counts as missing: null, or for text an NA-like token."""
    return F.expr(key_missing_sql(column))


def any_null_sql(columns: list[str]) -> str:
    """SQL text: true when any of the columns is null."""
    return "(" + " OR ".join(f"{q(c)} IS NULL" for c in columns) + ")"


def money_sums(columns: list[str]) -> list[Column]:
    """Money sums of the given columns, each named after its column."""
    return [F.expr(f"{money_sum_expr(q(c))} AS {q(c)}") for c in columns]


def monthly_rollup(line_items: DataFrame, null_keys: str = "drop") -> DataFrame:
    """One row per (tenant, period, rollup keys) with cost and both discounts summed.

    With `null_keys="keep"` rows with a missing key stay, as groups whose missing keys are null.
    """
    if null_keys == "drop":
        clean = line_items.where(f"NOT {any_missing_sql(ROLLUP_KEYS)}")
    else:
        text_keys = [k for k in ROLLUP_KEYS if _checks_tokens(k)]
        clean = line_items.withColumns({k: null_if_token(F.col(k)) for k in text_keys})
    return clean.groupBy(TENANT, PERIOD, *ROLLUP_KEYS).agg(*money_sums(MONEY_COLUMNS))


def keyed_sums(line_items: DataFrame) -> DataFrame:
    """Line items grouped by (tenant, period, rollup keys) before any key is dropped.

    Adds `line_items`, the number of line items in each group. Missing keys
    are groups of their own here, so this one aggregation yields both the
    rollup (`rollup_from_keyed`) and per-month line item counts; jobs that
    need both stage it once instead of deduplicating the raw rows twice.
    """
    return line_items.groupBy(TENANT, PERIOD, *ROLLUP_KEYS).agg(
        *money_sums(MONEY_COLUMNS), F.expr("count(1) AS line_items")
    )


def rollup_from_keyed(keyed: DataFrame) -> DataFrame:
    """The monthly rollup from `keyed_sums`: groups with a missing key left out."""
    return keyed.where(f"NOT {any_missing_sql(ROLLUP_KEYS)}").drop("line_items")


def dropped_key_rows(line_items: DataFrame) -> DataFrame:
    """Per (tenant, period): line items the rollup leaves out for a missing key, and their cost."""
    dropped = line_items.where(any_missing_sql(ROLLUP_KEYS))
    return dropped.groupBy(TENANT, PERIOD).agg(
        F.expr("count(1) AS dropped_rows"), F.expr(f"{money_sum_expr(q(COST))} AS dropped_cost")
    )

# Rollup keys without the two billing-period dates: groups across months.
USAGE_INTERVAL_KEYS = [
    k for k in ROLLUP_KEYS if k not in ("bill_billing_period_start_date", "bill_billing_period_end_date")
]


def cost_by_usage_interval(line_items: DataFrame) -> DataFrame:
    """Cost by the rollup keys without the billing-period dates, over all months together."""
    clean = line_items.where(f"NOT {any_missing_sql(USAGE_INTERVAL_KEYS)}")
    return clean.groupBy(TENANT, *USAGE_INTERVAL_KEYS).agg(F.expr(f"{money_sum_expr(q(COST))} AS cost"))


# Equivalent SQL (DuckDB dialect), building on the line items' common table expression.
_TOKENS_SQL = ", ".join(f"'{t}'" for t in NULL_TOKENS)


def null_token_sql(c: str) -> str:
    """SQL turning NA-like tokens of a text column into null."""
    return f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END"


def money_sum_sql(c: str, alias: str | None = None) -> str:
    """DuckDB SQL for a money sum that gives 0 when nothing is summed."""
    return f"CAST(coalesce(sum({c}), 0) AS DECIMAL(28,10)) AS {alias or c}"


_KEYS_NOT_NULL_SQL = " AND ".join(f"{k} IS NOT NULL" for k in ROLLUP_KEYS)

ROLLUP_CTE = f"""{ingest.LINE_ITEMS_CTE},
rollup_input AS (
    SELECT * REPLACE ({", ".join(f"{null_token_sql(k)} AS {k}" for k in ROLLUP_TEXT_KEYS)})
    FROM line_items
),
monthly_rollup AS (
    SELECT tenant, period, {", ".join(ROLLUP_KEYS)},
           {", ".join(money_sum_sql(c) for c in MONEY_COLUMNS)}
    FROM rollup_input
    WHERE {_KEYS_NOT_NULL_SQL}
    GROUP BY tenant, period, {", ".join(ROLLUP_KEYS)}
)"""

MONTHLY_ROLLUP_SQL = f"WITH {ROLLUP_CTE}\nSELECT * FROM monthly_rollup"

DROPPED_KEY_ROWS_SQL = f"""WITH {ROLLUP_CTE}
SELECT tenant, period, count(*) AS dropped_rows, {money_sum_sql(COST, "dropped_cost")}
FROM rollup_input WHERE NOT ({_KEYS_NOT_NULL_SQL})
GROUP BY tenant, period"""

COST_BY_USAGE_INTERVAL_SQL = f"""WITH {ROLLUP_CTE}
SELECT tenant, {", ".join(USAGE_INTERVAL_KEYS)}, {money_sum_sql(COST, "cost")}
FROM rollup_input WHERE {" AND ".join(f"{k} IS NOT NULL" for k in USAGE_INTERVAL_KEYS)}
GROUP BY tenant, {", ".join(USAGE_INTERVAL_KEYS)}"""

"""The column rules of `columns.py` as Spark SQL expression text.

Hot paths build their projections, filters and aggregates from these strings
with `selectExpr`, `where` and `F.expr`: one call into the JVM per projection
instead of several per column, which keeps planning cheap for wide tables.
The rules are the same as the `Column` helpers; tests check that both agree.
"""

from __future__ import annotations

from billweave.schema import ACCOUNT_ID_WIDTH, MISSING_TEXT, NULL_TOKENS

MONEY_SQL = "DECIMAL(28,10)"

# Report path 'year=YYYY/month=M/NAME', written without backslashes so it
# reads the same inside a SQL string literal.
PATH_PATTERN_SQL = "(^|/)year=([0-9]+)/month=([0-9]+)/([^/]+)$"


def q(name: str) -> str:
    """A column name quoted for SQL text."""
    return f"`{name}`"


def literal(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


TOKENS_SQL = ", ".join(literal(t) for t in NULL_TOKENS)


def pad_account_id_sql(expr: str, width: int = ACCOUNT_ID_WIDTH) -> str:
    """Account id as text padded with '0' to `width`, never truncated; null as padded 'missing'."""
    text = f"coalesce(CAST({expr} AS STRING), {literal(MISSING_TEXT)})"
    return f"lpad({text}, greatest({width}, length({text})), '0')"


def to_money_sql(expr: str) -> str:
    """A number as money, NaN as null."""
    d = f"CAST({expr} AS DOUBLE)"
    return f"CAST(CASE WHEN isnan({d}) THEN NULL ELSE {d} END AS {MONEY_SQL})"


def money_sum_sql(expr: str) -> str:
    """Sum of money that skips nulls and gives 0 when nothing is summed."""
    return f"CAST(coalesce(sum({expr}), 0) AS {MONEY_SQL})"


def money_sum_if_sql(condition: str, expr: str) -> str:
    """Sum of money over the rows where `condition` holds; 0 when none."""
    return money_sum_sql(f"CASE WHEN {condition} THEN {expr} END")


def period_from_path_sql(expr: str) -> str:
    """'yyyy_MM' from the year= and month= segments of a report path; null if it does not fit."""
    year = f"regexp_extract({expr}, {literal(PATH_PATTERN_SQL)}, 2)"
    month = f"regexp_extract({expr}, {literal(PATH_PATTERN_SQL)}, 3)"
    return f"CASE WHEN {year} <> '' THEN concat(lpad({year}, 4, '0'), '_', lpad({month}, 2, '0')) END"


def utc_date_sql(expr: str) -> str:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return f"CAST(to_utc_timestamp({expr}, current_timezone()) AS DATE)"


def is_token_or_null_sql(expr: str) -> str:
    """True when a text value is null, empty or an NA-like token (whole value, exact case)."""
    return f"({expr} IS NULL OR {expr} IN ({TOKENS_SQL}))"

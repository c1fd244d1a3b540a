"""Column expressions used across jobs.

Each helper returns a `Column`, so it runs inside Spark's generated code and
never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billweave.schema import ACCOUNT_ID_WIDTH, MISSING_TEXT, MONEY, NULL_TOKENS


def pad_account_id(c: Column, width: int = ACCOUNT_ID_WIDTH) -> Column:
    """Account id as text, left-padded with '0' to `width`, never truncated.

    Integer ids are written in decimal first. A missing id becomes the padded
    text 'missing', the same value an absent id column gets.
    """
    text = F.coalesce(c.cast("string"), F.lit(MISSING_TEXT))
    return F.lpad(text, F.greatest(F.lit(width), F.length(text)), "0")


def null_if_token(c: Column, tokens: list[str] = NULL_TOKENS) -> Column:
    """Text with empty values and NA-like tokens (whole value, exact case) as null."""
    return F.when(~c.isin(*tokens), c)


def nan_to_null(c: Column) -> Column:
    """A floating value with NaN turned into null."""
    return F.when(~F.isnan(c), c)


def to_money(c: Column) -> Column:
    """A number as money, NaN as null."""
    return nan_to_null(c.cast("double")).cast(MONEY)


def money_sum(c: Column) -> Column:
    """Sum of money that skips nulls and gives 0 when nothing is summed."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def money_sum_if(condition: Column, c: Column) -> Column:
    """Sum of money over the rows where `condition` holds; 0 when none."""
    return money_sum(F.when(condition, c))


_PATH_PATTERN = r"(?:^|/)year=(\d+)/month=(\d+)/([^/]+)$"


def period_from_path(path: Column) -> Column:
    """'yyyy_MM' billing month from the year= and month= segments of a report path.

    The month comes from the path, never from the billing dates in the rows.
    """
    year = F.regexp_extract(path, _PATH_PATTERN, 1)
    month = F.regexp_extract(path, _PATH_PATTERN, 2)
    return F.when(
        year != "", F.concat_ws("_", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"))
    )


def staged_name(path: Column) -> Column:
    """Staged file name: 'year=Y/month=M/NAME.snappy.parquet' gives 'Y_MM_NAME.csv'."""
    name = F.regexp_extract(path, _PATH_PATTERN, 3)
    return F.when(
        name != "",
        F.concat(
            period_from_path(path),
            F.lit("_"),
            F.replace(name, F.lit(".snappy.parquet"), F.lit(".csv")),
        ),
    )


def month_file(period: Column) -> Column:
    """Name of a month's rollup or enriched output: 'yyyy_MM' gives 'yyyy_MM_CUR.csv'."""
    return F.concat(period, F.lit("_CUR.csv"))


# A staged file name starts with its month, then a stem of letters and hyphens,
# then a five digit sequence number and '.csv'; only the stem's letter case varies.
STAGED_NAME_PATTERN = r"^(\d{4}_\d{2})_[A-Za-z-]*\d{5}\.csv"


def period_from_staged_name(name: Column, fail: bool = True) -> Column:
    """'yyyy_MM' month of a staged file name; raises for names that do not fit."""
    period = F.regexp_extract(name, STAGED_NAME_PATTERN, 1)
    if not fail:
        return F.when(period != "", period)
    return F.when(period != "", period).otherwise(
        F.raise_error(F.concat(F.lit("staged file name does not fit: "), name))
    )

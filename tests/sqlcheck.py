"""Runs equivalent SQL with DuckDB and compares its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = [
    "cur_lines",
    "cur_lines_legacy",
    "account_list",
    "billing_export",
    "approved_invoice_lines",
    "staged_files",
    "finished_periods",
]


def duck(folder: str, sql: str):
    """Run DuckDB SQL over the stored tables of `folder`, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.0000000001")))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(table) -> Counter:
    """Multiset of normalised rows of a pyarrow table or Spark DataFrame."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if hasattr(table, "read_all"):
        table = table.read_all()
    cols = table.column_names
    out = Counter()
    for r in table.to_pylist():
        out[tuple(_norm(r[c]) for c in cols)] += 1
    return out


def assert_same_rows(actual: DataFrame, expected, columns: list[str] | None = None) -> None:
    """Spark result equals the DuckDB result as a multiset, by column name."""
    if hasattr(expected, "read_all"):
        expected = expected.read_all()
    cols = columns or expected.column_names
    assert sorted(actual.columns) == sorted(cols), (actual.columns, cols)
    a = rows_of(actual.select(*cols))
    e = rows_of(expected.select(cols))
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]} unexpected {list(extra)[:2]}"
    )

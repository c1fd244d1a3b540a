"""Data quality: expectations, profiles turned into rule suites, and reconciliation.

Every check is one aggregation over the checked table. Only one-row results
(metrics, learned bounds, rule lists) reach the driver, never table rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billweave.operators import invoices as invoices_sql
from billweave.sources.tables import APPROVED_COLUMNS, LOAD_APPROVED_LINES_SQL

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)
TEXT_TYPES = (T.StringType, T.VarcharType, T.CharType)
TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)

# A column with at most this many distinct values gets a value-set rule.
VALUE_SET_MAX = 10
# Accuracy of the approximate quantiles: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, TEXT_TYPES):
        return "text"
    if isinstance(dtype, TIME_TYPES):
        return "time"
    return "other"


def _missing(c: Column, dtype: T.DataType) -> Column:
    """Null, or NaN for floating columns."""
    return c.isNull() | F.isnan(c) if isinstance(dtype, FLOATING_TYPES) else c.isNull()


def expect_not_null(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: rows, null rows (NaN counts as null, empty text does not), success."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_missing(F.col(c), types[c])).alias(f"_n{i}") for i, c in enumerate(columns)]
    one = rows.agg(*aggs)
    parts = [
        one.select(
            F.lit(c).alias("column_name"),
            F.col("_rows").cast("long").alias("total_rows"),
            F.col(f"_n{i}").cast("long").alias("null_rows"),
        )
        for i, c in enumerate(columns)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("success", F.col("null_rows") == 0)


def expect_between(rows: DataFrame, baseline: DataFrame, column: str) -> DataFrame:
    """Check `column` of `rows` against the min and max learned from `baseline`.

    Null and NaN are ignored when learning and when checking; bounds are
    inclusive. The two learned bounds are the only values brought to the driver.
    """
    value = F.col(column).cast("double")
    usable = value.isNotNull() & ~F.isnan(value)
    bounds = baseline.where(usable).agg(F.min(value).alias("low"), F.max(value).alias("high")).first()
    low, high = bounds["low"], bounds["high"]
    checked = rows.where(usable)
    if low is None:
        outside = F.lit(True)
    else:
        outside = (value < F.lit(low)) | (value > F.lit(high))
    result = checked.agg(
        F.count(F.lit(1)).cast("long").alias("checked_rows"),
        F.count_if(outside).cast("long").alias("outside_rows"),
    )
    return result.select(
        F.lit(column).alias("column_name"),
        F.lit(low).cast("double").alias("low"),
        F.lit(high).cast("double").alias("high"),
        "checked_rows",
        "outside_rows",
        (F.col("outside_rows") == 0).alias("success"),
    )


def value_text(c: Column, dtype: T.DataType) -> Column:
    """How a value is written in a value set: timestamps to the second in UTC, numbers as doubles."""
    if isinstance(dtype, TIME_TYPES):
        return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, NUMERIC_TYPES):
        return c.cast("double").cast("string")
    return c.cast("string")


PROFILE_SCHEMA = "column_name string, metric string, value double, text_value string"


def profile_table(rows: DataFrame) -> DataFrame:
    """Profile a table into a rule suite: one row per (column, metric).

    Metrics: row_count (column '*'); for every column null_fraction and
    distinct_count; numbers add min, max, mean, stddev (sample) and p25, p50,
    p75; text adds min_length and max_length; timestamps add min and max as
    seconds since 1970. A column with at most 10 distinct values adds
    value_set, its values sorted and joined by '|' (a bar or backslash inside a
    value has a backslash before it).
    """
    spark = rows.sparkSession
    fields = rows.schema.fields
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        kind = _kind(f.dataType)
        aggs += [F.count_if(c.isNull()).alias(f"nulls_{i}"), F.count_distinct(c).alias(f"distinct_{i}")]
        if kind == "numeric":
            d = c.cast("double")
            aggs += [
                F.min(d).alias(f"min_{i}"),
                F.max(d).alias(f"max_{i}"),
                F.avg(d).alias(f"mean_{i}"),
                F.stddev_samp(d).alias(f"stddev_{i}"),
                F.percentile_approx(d, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias(f"q_{i}"),
            ]
        elif kind == "text":
            aggs += [F.min(F.length(c)).alias(f"minlen_{i}"), F.max(F.length(c)).alias(f"maxlen_{i}")]
        elif kind == "time":
            aggs += [
                F.min(F.unix_timestamp(c)).alias(f"min_{i}"),
                F.max(F.unix_timestamp(c)).alias(f"max_{i}"),
            ]
    m = rows.agg(*aggs).first()
    n = m["rows"]

    def num(v) -> float | None:
        return None if v is None else float(v)

    metrics: list[tuple] = [("*", "row_count", float(n), None)]
    small: list[T.StructField] = []
    for i, f in enumerate(fields):
        kind = _kind(f.dataType)
        metrics.append((f.name, "null_fraction", (m[f"nulls_{i}"] / n) if n else None, None))
        metrics.append((f.name, "distinct_count", float(m[f"distinct_{i}"]), None))
        if kind == "numeric":
            q = m[f"q_{i}"] or [None, None, None]
            metrics += [
                (f.name, "min", num(m[f"min_{i}"]), None),
                (f.name, "max", num(m[f"max_{i}"]), None),
                (f.name, "mean", num(m[f"mean_{i}"]), None),
                (f.name, "stddev", num(m[f"stddev_{i}"]), None),
                (f.name, "p25", num(q[0]), None),
                (f.name, "p50", num(q[1]), None),
                (f.name, "p75", num(q[2]), None),
            ]
        elif kind == "text":
            metrics += [
                (f.name, "min_length", num(m[f"minlen_{i}"]), None),
                (f.name, "max_length", num(m[f"maxlen_{i}"]), None),
            ]
        elif kind == "time":
            metrics += [(f.name, "min", num(m[f"min_{i}"]), None), (f.name, "max", num(m[f"max_{i}"]), None)]
        if 0 < m[f"distinct_{i}"] <= VALUE_SET_MAX:
            small.append(f)
    suite = spark.createDataFrame(metrics, PROFILE_SCHEMA)
    if small:
        suite = suite.unionByName(_value_sets(rows, small))
    return suite


def _order_number(c: Column, dtype: T.DataType) -> Column:
    """Sort key of numbers and times in a value set; null for text, which sorts by itself."""
    if _kind(dtype) == "numeric":
        return c.cast("double")
    if _kind(dtype) == "time":
        return F.unix_micros(c.cast("timestamp")).cast("double")
    return F.lit(None).cast("double")


def escaped_value(text: Column) -> Column:
    """A value as it stands in a value_set, told apart from the bars between values."""
    return F.regexp_replace(text, r"([|\\])", r"\\$1")


def split_values(joined: str) -> list[str]:
    """The values of a value_set."""
    values = [""]
    for part in re.findall(r"\\.|\||[^\\|]+", joined, re.S):
        if part == "|":
            values.append("")
        else:
            values[-1] += part[1:] if part[0] == "\\" else part
    return values


def _value_sets(rows: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """value_set rows for columns known to have few distinct values."""
    parts = None
    for f in fields:
        c = F.col(f.name)
        part = (
            rows.where(c.isNotNull())
            .select(F.lit(f.name).alias("column_name"), c.alias("_v"))
            .distinct()
            .select(
                "column_name",
                F.struct(
                    _order_number(F.col("_v"), f.dataType).alias("n"),
                    (F.col("_v").cast("string") if _kind(f.dataType) == "text" else F.lit(None).cast("string")).alias("s"),
                    value_text(F.col("_v"), f.dataType).alias("t"),
                ).alias("_e"),
            )
        )
        parts = part if parts is None else parts.unionByName(part)
    return parts.groupBy("column_name").agg(
        F.lit("value_set").alias("metric"),
        F.lit(None).cast("double").alias("value"),
        F.array_join(F.transform(F.array_sort(F.collect_list("_e")), lambda e: escaped_value(e["t"])), "|").alias("text_value"),
    )


def validate_against_profile(rows: DataFrame, suite: DataFrame) -> DataFrame:
    """Apply a profile's rules to a table: a result per rule and one overall verdict.

    Rules: not_null where the profiled null fraction is 0; between the profiled
    min and max for numeric columns; in_set where a value set was profiled.
    Only columns present in `rows` are checked; nulls never break between or
    in_set. All rules are counted in one aggregation.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    entries = suite.where(F.col("column_name") != "*").collect()
    by_col: dict[str, dict[str, object]] = {}
    for e in entries:
        by_col.setdefault(e["column_name"], {})[e["metric"]] = (
            e["text_value"] if e["metric"] == "value_set" else e["value"]
        )
    rules: list[tuple[str, str, Column]] = []
    for name, metrics in sorted(by_col.items()):
        if name not in types:
            continue
        c, dtype = F.col(name), types[name]
        if metrics.get("null_fraction") == 0:
            rules.append((name, "not_null", c.isNull()))
        if _kind(dtype) == "numeric" and metrics.get("min") is not None:
            d = c.cast("double")
            rules.append((name, "between", (d < F.lit(metrics["min"])) | (d > F.lit(metrics["max"]))))
        if "value_set" in metrics:
            allowed = split_values(str(metrics["value_set"]))
            rules.append((name, "in_set", c.isNotNull() & ~value_text(c, dtype).isin(*allowed)))
    spark = rows.sparkSession
    schema = "column_name string, rule string, unexpected_rows bigint, success boolean"
    if not rules:
        return spark.createDataFrame([("*", "all", 0, True)], schema)
    counted = rows.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
    per_rule = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.lit(rule).alias("rule"),
                    F.col(f"r{i}").cast("long").alias("unexpected_rows"),
                )
                for i, (name, rule, _) in enumerate(rules)
            ]
        )
    )
    results = counted.select(per_rule.alias("r")).select("r.*").withColumn(
        "success", F.col("unexpected_rows") == 0
    )
    overall = results.agg(
        F.lit("*").alias("column_name"),
        F.lit("all").alias("rule"),
        F.count_if(~F.col("success")).cast("long").alias("unexpected_rows"),
        F.bool_and("success").alias("success"),
    )
    return results.unionByName(overall)


@dataclass
class Reconciliation:
    """Differences between two tables, one row per surplus copy, with the side it is on."""

    differences: DataFrame

    def equal(self) -> bool:
        """True when neither side has a row the other lacks."""
        return self.differences.isEmpty()


def reconcile_tables(actual: DataFrame, expected: DataFrame) -> Reconciliation:
    """Compare two tables as multisets, nulls equal and order ignored.

    `actual` is projected onto the columns of `expected`. A row `expected` has
    more often is 'missing'; a row `actual` has more often is 'unexpected'.
    """
    cols = expected.columns
    types = {f.name: f.dataType for f in expected.schema.fields}
    left = actual.select(*[F.col(c).cast(types[c]).alias(c) for c in cols])
    right = expected.select(*cols)
    missing = right.exceptAll(left).select(F.lit("missing").alias("side"), *cols)
    unexpected = left.exceptAll(right).select(F.lit("unexpected").alias("side"), *cols)
    return Reconciliation(missing.unionByName(unexpected))


# Equivalent SQL (DuckDB dialect) for the default checks. NaN is recognised by its
# text form, which stays exact where filter pushdown on isnan() does not.
EXPECT_NOT_NULL_SQL = """
SELECT 'bill_invoice_id' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE bill_invoice_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE bill_invoice_id IS NULL) = 0 AS success
FROM cur_lines
UNION ALL
SELECT 'line_item_usage_amount', count(*),
       count(*) FILTER (WHERE line_item_usage_amount IS NULL OR isnan(line_item_usage_amount)),
       count(*) FILTER (WHERE line_item_usage_amount IS NULL OR isnan(line_item_usage_amount)) = 0
FROM cur_lines"""

EXPECT_BETWEEN_SQL = """
WITH bounds AS (
    SELECT min(line_item_usage_amount) FILTER (WHERE CAST(line_item_usage_amount AS VARCHAR) <> 'nan') AS low,
           max(line_item_usage_amount) FILTER (WHERE CAST(line_item_usage_amount AS VARCHAR) <> 'nan') AS high
    FROM cur_lines_legacy
),
checked AS (
    SELECT count(*) FILTER (WHERE CAST(c.line_item_usage_amount AS VARCHAR) <> 'nan') AS checked_rows,
           count(*) FILTER (WHERE CAST(c.line_item_usage_amount AS VARCHAR) <> 'nan'
                              AND (c.line_item_usage_amount < b.low OR c.line_item_usage_amount > b.high))
           AS outside_rows
    FROM cur_lines c CROSS JOIN bounds b
)
SELECT 'line_item_usage_amount' AS column_name, b.low, b.high, c.checked_rows, c.outside_rows,
       c.outside_rows = 0 AS success
FROM bounds b CROSS JOIN checked c"""

RECONCILE_WITH_APPROVED_SQL = f"""WITH {invoices_sql.INVOICE_CTE},
computed AS (
    SELECT {", ".join(APPROVED_COLUMNS)} FROM invoice_lines
    WHERE tenant = 'orion'
      AND bill_billing_period_start_date IN (SELECT bill_billing_period_start_date FROM approved_invoice_lines)
),
approved AS ({LOAD_APPROVED_LINES_SQL})
SELECT 'missing' AS side, * FROM (SELECT * FROM approved EXCEPT ALL SELECT * FROM computed)
UNION ALL
SELECT 'unexpected' AS side, * FROM (SELECT * FROM computed EXCEPT ALL SELECT * FROM approved)"""


def reconcile_summary(computed: DataFrame, approved: DataFrame) -> DataFrame:
    """Per invoice and billing month: approved and computed line counts and totals side by side.

    Both inputs are invoice lines with the approved columns (amounts as money).
    Each side is aggregated per invoice first, so the join is between two small
    tables. A side without the invoice gives 0 lines and zero amounts.
    """
    keys = ["bill_invoice_id", "bill_billing_period_start_date"]
    measures = ["charges", "discount_spp", "credits", "tax", "total"]
    money = T.DecimalType(28, 10)

    def per_invoice(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"{side}_lines"),
            *[F.coalesce(F.sum(m), F.lit(0)).cast(money).alias(f"{side}_{m}") for m in measures],
        )

    both = per_invoice(approved, "approved").join(per_invoice(computed, "computed"), keys, "full")
    zero = F.lit(0).cast(money)
    cols = [F.coalesce(F.col("approved_lines"), F.lit(0)).cast("long").alias("approved_lines"),
            F.coalesce(F.col("computed_lines"), F.lit(0)).cast("long").alias("computed_lines")]
    for m in measures:
        cols += [F.coalesce(F.col(f"approved_{m}"), zero).alias(f"approved_{m}"),
                 F.coalesce(F.col(f"computed_{m}"), zero).alias(f"computed_{m}")]
    out = both.select(*keys, *cols)
    equal = F.col("approved_lines") == F.col("computed_lines")
    for m in measures:
        equal = equal & (F.col(f"approved_{m}") == F.col(f"computed_{m}"))
    return out.withColumn("total_difference", (F.col("computed_total") - F.col("approved_total")).cast(money)).withColumn(
        "equal", equal
    )


def _summary_sql() -> str:
    measures = ["charges", "discount_spp", "credits", "tax", "total"]
    def side(name: str, table: str) -> str:
        sums = ", ".join(f"CAST(coalesce(sum({m}), 0) AS DECIMAL(28,10)) AS {name}_{m}" for m in measures)
        return (f"SELECT bill_invoice_id, bill_billing_period_start_date, count(*) AS {name}_lines, {sums} "
                f"FROM {table} GROUP BY ALL")
    cols = ["CAST(coalesce(a.approved_lines, 0) AS BIGINT) AS approved_lines",
            "CAST(coalesce(c.computed_lines, 0) AS BIGINT) AS computed_lines"]
    for m in measures:
        cols += [f"coalesce(a.approved_{m}, 0) AS approved_{m}", f"coalesce(c.computed_{m}, 0) AS computed_{m}"]
    equal = " AND ".join(["approved_lines = computed_lines"] + [f"approved_{m} = computed_{m}" for m in measures])
    return f"""WITH {invoices_sql.INVOICE_CTE},
computed AS (
    SELECT {", ".join(APPROVED_COLUMNS)} FROM invoice_lines
    WHERE tenant = 'orion'
      AND bill_billing_period_start_date IN (SELECT bill_billing_period_start_date FROM approved_invoice_lines)
),
approved AS ({LOAD_APPROVED_LINES_SQL}),
a AS ({side("approved", "approved")}),
c AS ({side("computed", "computed")}),
joined AS (
    SELECT coalesce(a.bill_invoice_id, c.bill_invoice_id) AS bill_invoice_id,
           coalesce(a.bill_billing_period_start_date, c.bill_billing_period_start_date)
           AS bill_billing_period_start_date,
           {", ".join(cols)}
    FROM a FULL JOIN c ON a.bill_invoice_id = c.bill_invoice_id
     AND a.bill_billing_period_start_date = c.bill_billing_period_start_date
)
SELECT *, CAST(computed_total - approved_total AS DECIMAL(28,10)) AS total_difference, {equal} AS equal
FROM joined"""


RECONCILE_SUMMARY_SQL = _summary_sql()


def _validate_sql() -> str:
    numeric = {"charges", "discount_spp", "credits", "tax", "total"}
    dates = {"bill_billing_period_start_date", "bill_billing_period_end_date"}
    parts = []
    for c in APPROVED_COLUMNS:
        parts.append(
            f"""SELECT '{c}' AS column_name, 'not_null' AS rule,
       (SELECT count(*) FROM target WHERE {c} IS NULL) AS unexpected_rows
WHERE (SELECT count(*) FILTER (WHERE {c} IS NULL) FROM approved_invoice_lines) = 0"""
        )
        if c in numeric:
            parts.append(
                f"""SELECT '{c}', 'between',
       (SELECT count(*) FROM target, (SELECT min({c}) AS lo, max({c}) AS hi FROM approved_invoice_lines) b
        WHERE CAST(target.{c} AS DOUBLE) < b.lo OR CAST(target.{c} AS DOUBLE) > b.hi)
WHERE (SELECT count({c}) FROM approved_invoice_lines) > 0"""
            )
        kind = "DOUBLE" if c in numeric else ("TIMESTAMPTZ" if c in dates else "VARCHAR")
        parts.append(
            f"""SELECT '{c}', 'in_set',
       (SELECT count(*) FROM target WHERE {c} IS NOT NULL AND CAST({c} AS {kind}) NOT IN
            (SELECT DISTINCT CAST({c} AS {kind}) FROM approved_invoice_lines WHERE {c} IS NOT NULL))
WHERE (SELECT count(DISTINCT {c}) FROM approved_invoice_lines) BETWEEN 1 AND {VALUE_SET_MAX}"""
        )
    rules = "\nUNION ALL\n".join(parts)
    return f"""WITH {invoices_sql.INVOICE_CTE},
target AS (
    SELECT * FROM invoice_lines
    WHERE tenant = 'orion'
      AND bill_billing_period_start_date IN (SELECT bill_billing_period_start_date FROM approved_invoice_lines)
),
rules AS (
{rules}
)
SELECT column_name, rule, CAST(unexpected_rows AS BIGINT) AS unexpected_rows, unexpected_rows = 0 AS success
FROM rules
UNION ALL
SELECT '*', 'all', CAST(count(*) FILTER (WHERE unexpected_rows > 0) AS BIGINT), bool_and(unexpected_rows = 0)
FROM rules"""


VALIDATE_AGAINST_PROFILE_SQL = _validate_sql()

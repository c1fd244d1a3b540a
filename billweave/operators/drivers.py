"""Why and when cost arises: what changed between two months, and cost on the days it covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billweave.functions import money_sum, money_sum_if
from billweave.operators import ingest
from billweave.schema import COST, ITEM_TYPE, MONEY, PERIOD, TENANT, USAGE_ID
from billweave.session import join_small

GROUP = [TENANT, USAGE_ID, "product_product_name", "line_item_currency_code"]
ITEM = [*GROUP, "line_item_usage_type", "line_item_operation"]
DAY_MICROS = 86_400_000_000


def cost_change_drivers(line_items: DataFrame) -> DataFrame:
    """Each group's usage cost against the month before, split into what drove the change.

    An item is a usage type and operation. Items without rows in one of the two months
    are new or ended usage. For the others a change in quantity is priced at the old
    price, and the rest is the price's doing; where a quantity isn't above 0 the change
    can't be split. Months are compared by stacking each one on the next, so nothing is
    joined item by item.
    """
    month = F.expr("CAST(substr(period, 1, 4) AS INT) * 12 + CAST(substr(period, 6, 2) AS INT) - 1")
    quantity = F.coalesce(F.nanvl("line_item_usage_amount", F.lit(0.0)), F.lit(0.0))
    usage = line_items.where(F.col(ITEM_TYPE) == "Usage").groupBy(*ITEM, month.alias("month"))
    monthly = usage.agg(money_sum(F.col(COST)).alias("c"), F.sum(quantity).alias("q")).checkpoint()
    spans = monthly.groupBy(TENANT).agg(F.min("month").alias("first"), F.max("month").alias("last"))
    now = monthly.withColumn("now", F.lit(True))
    before = monthly.withColumns({"month": F.col("month") + 1, "now": F.lit(False)})
    is_now = F.col("now")
    items = now.unionByName(before).groupBy(*ITEM, "month").agg(
        money_sum_if(is_now, F.col("c")).alias("cost"),
        money_sum_if(~is_now, F.col("c")).alias("previous_cost"),
        F.sum(F.when(is_now, F.col("q"))).alias("q"),
        F.sum(F.when(~is_now, F.col("q"))).alias("q0"),
    )
    compared = join_small(items, spans, TENANT, "inner").where("month > first AND month <= last")
    cost, previous = F.col("cost"), F.col("previous_cost")
    begun, ended = F.col("q0").isNull(), F.col("q").isNull()
    split = F.expr("q > 0 AND q0 > 0")
    at_old_price = previous.cast("double") * F.col("q") / F.col("q0")
    period = F.format_string("%04d_%02d", F.expr("CAST(month div 12 AS INT)"), (F.col("month") % 12 + 1).cast("int"))
    return compared.groupBy(*GROUP, period.alias(PERIOD)).agg(
        money_sum(previous).alias("previous_cost"),
        money_sum(cost).alias("cost"),
        money_sum_if(begun, cost).alias("new_cost"),
        money_sum_if(ended, -previous).alias("ended_cost"),
        F.coalesce(F.sum(F.when(split, at_old_price - previous.cast("double"))), F.lit(0.0)).alias("quantity_effect"),
        F.coalesce(F.sum(F.when(split, cost.cast("double") - at_old_price)), F.lit(0.0)).alias("price_effect"),
        money_sum_if(~begun & ~ended & ~split, (cost - previous).cast(MONEY)).alias("other_change"),
    )


def daily_accrued_cost(line_items: DataFrame) -> DataFrame:
    """Cost per UTC day, each line item's spread evenly over the time it covers.

    A line item that ends at or before its start belongs wholly to the day it starts.
    Line items that cover the same time are summed before they are spread, so a month's
    many fees and taxes don't multiply by its days one by one.
    """
    spans = line_items.groupBy(
        *GROUP,
        PERIOD,
        F.expr("unix_micros(line_item_usage_start_date) AS begun"),
        F.expr("unix_micros(greatest(line_item_usage_start_date, line_item_usage_end_date)) AS ended"),
    ).agg(money_sum(F.col(COST)).cast("double").alias("whole"))
    day = f"CAST(floor({{}} / {DAY_MICROS}) AS INT)"
    days = f"sequence({day.format('begun')}, {day.format('greatest(begun, ended - 1)')})"
    spread = spans.withColumn("day", F.explode(F.expr(days)))
    inside = f"least(ended, (day + 1L) * {DAY_MICROS}) - greatest(begun, day * {DAY_MICROS}L)"
    part = F.expr(f"CASE WHEN ended > begun THEN whole * (({inside}) / (ended - begun)) ELSE whole END")
    date = F.date_from_unix_date("day")
    billed_elsewhere = F.coalesce(F.col(PERIOD) != F.date_format(date, "yyyy_MM"), F.lit(True))
    return spread.groupBy(*GROUP, date.alias("usage_date")).agg(
        F.sum(part).alias("cost"), F.sum(F.when(billed_elsewhere, part).otherwise(F.lit(0.0))).alias("other_month_cost")
    )


# Equivalent SQL (DuckDB dialect) over the raw tables.
_GROUP_SQL = ", ".join(GROUP)

COST_CHANGE_DRIVERS_SQL = f"""
WITH {ingest.LINE_ITEMS_CTE},
monthly AS (
    SELECT {", ".join(ITEM)}, strptime(period, '%Y_%m') AS month, coalesce(sum({COST}), 0) AS c,
           coalesce(sum(line_item_usage_amount) FILTER (NOT isnan(line_item_usage_amount)), 0) AS q
    FROM line_items WHERE {ITEM_TYPE} = 'Usage' GROUP BY ALL
),
spans AS (SELECT tenant, min(month) AS first, max(month) AS last FROM monthly GROUP BY tenant),
paired AS (
    SELECT {", ".join(f"coalesce(n.{c}, b.{c}) AS {c}" for c in GROUP)}, coalesce(n.month, b.month + INTERVAL 1 MONTH) AS month,
           n.c, b.c AS c0, n.q, b.q AS q0
    FROM monthly n FULL JOIN monthly b ON n.month = b.month + INTERVAL 1 MONTH
     AND {" AND ".join(f"n.{c} IS NOT DISTINCT FROM b.{c}" for c in ITEM)}
)
SELECT {_GROUP_SQL}, strftime(month, '%Y_%m') AS period, CAST(coalesce(sum(c0), 0) AS DECIMAL(28,10)) AS previous_cost,
       CAST(coalesce(sum(c), 0) AS DECIMAL(28,10)) AS cost,
       CAST(coalesce(sum(c) FILTER (q0 IS NULL), 0) AS DECIMAL(28,10)) AS new_cost,
       CAST(coalesce(-sum(c0) FILTER (q IS NULL), 0) AS DECIMAL(28,10)) AS ended_cost,
       coalesce(sum(CAST(c0 AS DOUBLE) * (q / q0 - 1)) FILTER (q > 0 AND q0 > 0), 0.0) AS quantity_effect,
       coalesce(sum(CAST(c AS DOUBLE) - CAST(c0 AS DOUBLE) * q / q0) FILTER (q > 0 AND q0 > 0), 0.0) AS price_effect,
       CAST(coalesce(sum(c - c0) FILTER (NOT (q > 0 AND q0 > 0)), 0) AS DECIMAL(28,10)) AS other_change
FROM paired JOIN spans USING (tenant) WHERE month > first AND month <= last GROUP BY ALL"""

DAILY_ACCRUED_COST_SQL = f"""
WITH {ingest.LINE_ITEMS_CTE},
timed AS (
    SELECT {_GROUP_SQL}, period, coalesce(CAST({COST} AS DOUBLE), 0) AS cost,
           line_item_usage_start_date AT TIME ZONE 'UTC' AS begun, line_item_usage_end_date AT TIME ZONE 'UTC' AS ended
    FROM line_items
),
days AS (
    SELECT *, unnest(generate_series(date_trunc('day', begun), greatest(begun, ended - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS day
    FROM timed
),
parts AS (
    SELECT *, CASE WHEN ended <= begun THEN cost
                   ELSE cost * (epoch_us(least(ended, day + INTERVAL 1 DAY)) - epoch_us(greatest(begun, day))) / (epoch_us(ended) - epoch_us(begun)) END AS part
    FROM days
)
SELECT {_GROUP_SQL}, CAST(day AS DATE) AS usage_date, sum(part) AS cost,
       coalesce(sum(part) FILTER (period <> strftime(day, '%Y_%m')), 0.0) AS other_month_cost
FROM parts GROUP BY ALL"""

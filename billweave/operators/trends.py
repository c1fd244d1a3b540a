"""Spend over time: days that stand out, and next month's expected cost."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billweave.functions import money_sum
from billweave.functions.sql import utc_date_sql
from billweave.operators import ingest
from billweave.schema import COST, ITEM_TYPE, MONEY, PERIOD, TENANT, USAGE_ID
from billweave.session import join_small

DAILY_SERIES = [TENANT, USAGE_ID, "product_product_name", "line_item_currency_code"]
ACCOUNT_SERIES = [TENANT, USAGE_ID, "line_item_currency_code"]
SPIKE_DAYS = 28
SPIKE_RATIO = Decimal(3)

# How much of the gap between the expected and the actual cost a new month closes, per candidate forecast.
SMOOTHING = (1.0, 0.8, 0.6, 0.4)


def daily_usage_cost(line_items: DataFrame, series: list[str]) -> DataFrame:
    """Usage cost per series and UTC day, from usage that spans at most 24 hours."""
    short = F.expr("line_item_usage_end_date <= line_item_usage_start_date + INTERVAL 24 HOURS")
    usage = line_items.where((F.col(ITEM_TYPE) == "Usage") & short)
    day = F.expr(f"{utc_date_sql('line_item_usage_start_date')} AS usage_date")
    return usage.groupBy(*series, day).agg(money_sum(F.col(COST)).alias("cost"))


def daily_cost_spikes(line_items: DataFrame, days: int = SPIKE_DAYS, ratio: Decimal = SPIKE_RATIO) -> DataFrame:
    """Days on which a series cost more than `ratio` times its average over the `days` before.

    Absent days count as cost 0. Days that lie less than `days` after the series' first
    have no full history and are left out. Cost is summed per day first, so the windows
    run over one row per day, and amounts are compared as exact decimals.
    """
    series = Window.partitionBy(*DAILY_SERIES)
    by_day = series.orderBy(F.unix_date("usage_date"))
    daily = daily_usage_cost(line_items, DAILY_SERIES).withColumns(
        {
            "earlier": F.coalesce(F.sum("cost").over(by_day.rangeBetween(-days, -1)), F.lit(0)).cast(MONEY),
            "first_day": F.min("usage_date").over(series),
        }
    )
    high = F.col("cost") * F.lit(Decimal(days)) > F.col("earlier") * F.lit(ratio)
    full = F.datediff("usage_date", "first_day") >= days
    return daily.where(full & (F.col("earlier") > 0) & high).select(
        *DAILY_SERIES, "usage_date", "cost", (F.col("earlier").cast("double") / days).alias("average_cost")
    )


def smoothed_sql(alpha: float, costs: str) -> str:
    """SQL text: the expected cost after a list of months, and the summed error of all expectations on the way."""
    start = "CAST(NULL AS DOUBLE) AS expected, 0D AS error"
    step = (
        f"named_struct('expected', coalesce({alpha}D * cost + {1 - alpha}D * past.expected, cost), "
        "'error', past.error + coalesce(abs(cost - past.expected), 0D))"
    )
    return f"aggregate({costs}, struct({start}), (past, cost) -> {step})"


def forecast_account_cost(line_items: DataFrame) -> DataFrame:
    """Each account's expected cost in the month after its tenant's last one.

    Monthly costs are smoothed exponentially from the account's first month on; months
    without rows cost 0. How fast the forecast follows new costs is chosen per tenant,
    as what would have erred least over the months known so far. `backtest` is what the
    same method says of the last month when it knows only the months before.
    """
    month = "CAST(substr(period, 1, 4) AS INT) * 12 + CAST(substr(period, 6, 2) AS INT) - 1"
    monthly = line_items.groupBy(*ACCOUNT_SERIES, F.expr(f"{month} AS month")).agg(money_sum(F.col(COST)).alias("cost")).checkpoint()
    account = monthly.groupBy(*ACCOUNT_SERIES).agg(
        F.map_from_entries(F.collect_list(F.struct("month", "cost"))).alias("costs"), F.min("month").alias("first")
    )
    # The tables joined here and below hold one row per tenant.
    account = join_small(account, monthly.groupBy(TENANT).agg(F.max("month").alias("last")), TENANT, "inner")
    of_month = "CAST(coalesce(costs[m], 0) AS DOUBLE)"
    before = f"CASE WHEN first < last THEN transform(sequence(first, last - 1), m -> {of_month}) ELSE array() END"
    known = account.select(
        *ACCOUNT_SERIES, "last", F.expr("coalesce(costs[last], 0)").cast(MONEY).alias("last_cost"), F.expr(f"{before} AS before")
    ).withColumn("all_months", F.expr("concat(before, array(CAST(last_cost AS DOUBLE)))"))
    candidates = known.select(
        *ACCOUNT_SERIES,
        "last",
        "last_cost",
        F.array(*[F.expr(smoothed_sql(a, "before")) for a in SMOOTHING]).alias("past"),
        F.array(*[F.expr(smoothed_sql(a, "all_months")) for a in SMOOTHING]).alias("now"),
    )

    def best(months: str) -> Column:
        errors = [F.struct(F.sum(F.col(months)[k]["error"]).alias("error"), F.lit(k).alias("k")) for k in range(len(SMOOTHING))]
        return F.array_min(F.array(*errors))["k"].alias(f"best_{months}")

    chosen = candidates.groupBy(TENANT).agg(best("past"), best("now"))
    next_month = F.format_string("%04d_%02d", F.expr("(last + 1) div 12").cast("int"), ((F.col("last") + 1) % 12 + 1).cast("int"))
    return join_small(candidates, chosen, TENANT, "inner").select(
        *ACCOUNT_SERIES,
        next_month.alias("forecast_period"),
        "last_cost",
        F.expr("now[best_now].expected AS forecast"),
        F.expr("coalesce(past[best_past].expected, 0D) AS backtest"),
    )


# Equivalent SQL (DuckDB dialect) over the raw tables.
DAILY_COST_SPIKES_SQL = f"""
WITH {ingest.LINE_ITEMS_CTE},
daily AS (
    SELECT {", ".join(DAILY_SERIES)}, CAST(line_item_usage_start_date AT TIME ZONE 'UTC' AS DATE) AS usage_date,
           CAST(coalesce(sum({COST}), 0) AS DECIMAL(28,10)) AS cost
    FROM line_items
    WHERE {ITEM_TYPE} = 'Usage' AND line_item_usage_end_date - line_item_usage_start_date <= INTERVAL 24 HOURS
    GROUP BY ALL
),
compared AS (
    SELECT d.*, (SELECT sum(e.cost) FROM daily e
                 WHERE e.tenant = d.tenant AND e.line_item_usage_account_id = d.line_item_usage_account_id
                   AND e.product_product_name IS NOT DISTINCT FROM d.product_product_name
                   AND e.line_item_currency_code = d.line_item_currency_code
                   AND e.usage_date BETWEEN d.usage_date - 28 AND d.usage_date - 1) AS earlier,
           min(usage_date) OVER (PARTITION BY {", ".join(DAILY_SERIES)}) AS first_day
    FROM daily d
)
SELECT * EXCLUDE (earlier, first_day), CAST(earlier AS DOUBLE) / 28 AS average_cost FROM compared
WHERE usage_date - first_day >= 28 AND earlier > 0 AND cost * 28 > earlier * 3"""

"""Commitments: how much daily spend to commit to in exchange for a discount."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billweave.functions import money_sum
from billweave.operators import ingest
from billweave.operators.trends import daily_usage_cost
from billweave.schema import COST, ITEM_TYPE, MONEY, PAYER_ID, TENANT
from billweave.session import join_small

COMMITTED_SERIES = [TENANT, PAYER_ID, "product_product_name", "line_item_currency_code"]
COMMITMENT_DAYS = 365
COMMITMENT_DISCOUNT = Decimal("0.28")


def commitment_plan(line_items: DataFrame, days: int = COMMITMENT_DAYS, discount: Decimal = COMMITMENT_DISCOUNT) -> DataFrame:
    """Per payer and product, the daily commitment that would have cost least over the last `days`.

    A commitment is paid every day and covers usage worth more than itself, by the discount;
    usage beyond that is paid in full. Covering one more unit of daily usage costs
    `1 - discount` on all days and saves 1 on each day that uses it. So it pays while more
    than `days * (1 - discount)` days use it, and the best level is the usage of the first
    day, from the highest down, beyond that many. A series has at most `days` values.
    """
    daily = daily_usage_cost(line_items, COMMITTED_SERIES).checkpoint()
    # One row per tenant.
    latest = daily.groupBy(TENANT).agg(F.max("usage_date").alias("latest"))
    year = join_small(daily, latest, TENANT, "inner").where((F.datediff("latest", "usage_date") < days) & (F.col("cost") > 0))
    paid_days = days * (1 - discount)
    series = year.groupBy(*COMMITTED_SERIES).agg(
        money_sum(F.col("cost")).alias("on_demand_cost"), F.sort_array(F.collect_list("cost"), asc=False).alias("demand")
    )
    covered = series.withColumn("covered", F.coalesce(F.get("demand", F.lit(int(paid_days))), F.lit(0)).cast(MONEY))
    beyond = "aggregate(demand, CAST(0 AS DECIMAL(38,10)), (paid, day) -> CAST(paid + greatest(day - covered, 0) AS DECIMAL(38,10)))"
    return covered.select(
        *COMMITTED_SERIES,
        "on_demand_cost",
        (F.col("covered") * F.lit(1 - discount)).cast("double").alias("commitment"),
        (F.col("covered") * F.lit(paid_days) + F.expr(beyond)).cast("double").alias("planned_cost"),
    )


# Equivalent SQL (DuckDB dialect) over the raw tables: it prices every day's usage as the covered level and takes the cheapest.
COMMITMENT_PLAN_SQL = f"""
WITH {ingest.LINE_ITEMS_CTE},
daily AS (
    SELECT {", ".join(COMMITTED_SERIES)}, CAST(line_item_usage_start_date AT TIME ZONE 'UTC' AS DATE) AS usage_date, coalesce(sum({COST}), 0) AS cost
    FROM line_items
    WHERE {ITEM_TYPE} = 'Usage' AND line_item_usage_end_date - line_item_usage_start_date <= INTERVAL 24 HOURS
    GROUP BY ALL
),
demand AS (
    SELECT *, hash(tenant, {PAYER_ID}, product_product_name, line_item_currency_code) AS series FROM daily
    WHERE cost > 0 AND usage_date > (SELECT max(usage_date) FROM daily latest WHERE latest.tenant = daily.tenant) - 365
),
levels AS (SELECT DISTINCT series, cost AS level FROM demand UNION SELECT DISTINCT series, 0 FROM demand),
priced AS (
    SELECT series, level, CAST(level AS DECIMAL(28,10)) * 262.8 + sum(greatest(cost - level, 0)) AS planned
    FROM levels JOIN demand USING (series) GROUP BY series, level
),
best AS (SELECT * FROM priced QUALIFY row_number() OVER (PARTITION BY series ORDER BY planned, level) = 1)
SELECT {", ".join(COMMITTED_SERIES)}, CAST(sum(cost) AS DECIMAL(28,10)) AS on_demand_cost,
       CAST(any_value(level) AS DOUBLE) * 0.72 AS commitment, CAST(any_value(planned) AS DOUBLE) AS planned_cost
FROM demand JOIN best USING (series) GROUP BY ALL"""

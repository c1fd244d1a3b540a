"""Chargeback: every month's cost split over the teams named by resource tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billweave.functions import money_sum
from billweave.operators import ingest
from billweave.schema import COST, KEPT_COLUMNS, MONEY, PERIOD, TEAM_TAG, TENANT, USAGE_ID

# Teams share the untagged cost of an account within a tenant, month and currency.
SHARED_WITHIN = [TENANT, PERIOD, USAGE_ID, "line_item_currency_code"]


def team_chargeback(line_items: DataFrame, tag: str = TEAM_TAG) -> DataFrame:
    """Cost per team: its own tagged cost and its share of what the account left untagged.

    A team's weight is the sum of its line items' costs above 0. Without any weight
    the untagged cost stays on a row of its own, whose team is null. So nothing of an
    account's cost is lost. Line items are first summed per team, so an account with
    most of the rows costs one row per team and task, and the shares are worked out
    over the few teams of each account.
    """
    cost = F.col(COST)
    per_team = line_items.groupBy(*SHARED_WITHIN, F.when(F.col(tag) != "", F.col(tag)).alias("team")).agg(
        money_sum(cost).alias("own_cost"), money_sum(F.when(cost > 0, cost)).alias("weight")
    )
    account = Window.partitionBy(*SHARED_WITHIN)
    tagged = F.col("team").isNotNull()
    shared = per_team.withColumns(
        {
            "untagged": F.coalesce(F.sum(F.when(~tagged, F.col("own_cost"))).over(account).cast("double"), F.lit(0.0)),
            "weights": F.coalesce(F.sum(F.when(tagged, F.col("weight"))).over(account).cast("double"), F.lit(0.0)),
        }
    ).where(tagged | (F.col("weights") == 0))
    share = F.col("untagged") * (F.col("weight").cast("double") / F.col("weights"))
    return shared.select(
        *SHARED_WITHIN,
        "team",
        F.when(tagged, F.col("own_cost")).otherwise(F.lit(0)).cast(MONEY).alias("tagged_cost"),
        F.when(~tagged, F.col("untagged")).when(F.col("weights") > 0, share).otherwise(F.lit(0.0)).alias("untagged_share"),
    )


# Equivalent SQL (DuckDB dialect) over the raw tables.
TEAM_CHARGEBACK_SQL = f"""
WITH {ingest.line_items_cte([*KEPT_COLUMNS, TEAM_TAG])},
tagged AS (SELECT *, nullif({TEAM_TAG}, '') AS team FROM line_items),
teams AS (
    SELECT tenant, period, line_item_usage_account_id AS account, line_item_currency_code AS currency, team,
           coalesce(sum({COST}), 0) AS own, coalesce(sum({COST}) FILTER ({COST} > 0), 0) AS weight
    FROM tagged WHERE team IS NOT NULL GROUP BY ALL
),
untagged AS (
    SELECT tenant, period, line_item_usage_account_id AS account, line_item_currency_code AS currency,
           coalesce(sum({COST}), 0) AS cost
    FROM tagged WHERE team IS NULL GROUP BY ALL
),
weights AS (SELECT tenant, period, account, currency, sum(weight) AS weight FROM teams GROUP BY ALL)
SELECT t.tenant, t.period, t.account AS line_item_usage_account_id, t.currency AS line_item_currency_code, t.team,
       CAST(t.own AS DECIMAL(28,10)) AS tagged_cost,
       CASE WHEN w.weight > 0 THEN coalesce(CAST(u.cost AS DOUBLE), 0) * CAST(t.weight AS DOUBLE) / CAST(w.weight AS DOUBLE) ELSE 0.0 END AS untagged_share
FROM teams t JOIN weights w USING (tenant, period, account, currency)
LEFT JOIN untagged u USING (tenant, period, account, currency)
UNION ALL
SELECT u.tenant, u.period, u.account, u.currency, NULL, 0, CAST(u.cost AS DOUBLE)
FROM untagged u LEFT JOIN weights w USING (tenant, period, account, currency)
WHERE coalesce(w.weight, 0) = 0"""

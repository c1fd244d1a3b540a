"""The provider's billing export: names over time, and its cost against the usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billweave.functions import money_sum, to_money
from billweave.functions.sql import pad_account_id_sql, utc_date_sql
from billweave.operators import ingest
from billweave.schema import COST, MONEY, PERIOD, USAGE_ID
from billweave.session import join_small

COMPARED_BY = [PERIOD, "account_id", "product_name", "currency_code"]


def account_name_history(export: DataFrame) -> DataFrame:
    """The names of every payer and linked account over time, one row per unbroken run of a name.

    valid_to is the start of the account's next name, null for the latest one. Months
    in which an account is absent don't end a run. Rows without an id, name or start
    are ignored; of several names at one start the smallest by code point counts.
    """
    sides = [
        export.select(F.col(f"{side}_account_id").alias("id"), F.col(f"{side}_account_name").alias("name"), F.col("billing_period_start").alias("start"))
        for side in ("payer", "linked")
    ]
    named = sides[0].unionAll(sides[1]).where("id <> '' AND name <> '' AND start IS NOT NULL")
    per_start = named.groupBy(F.expr(f"{pad_account_id_sql('id')} AS account_id"), "start").agg(F.min("name").alias("name"))
    in_order = Window.partitionBy("account_id").orderBy("start")
    before = F.lag("name").over(in_order)
    runs = per_start.withColumn("before", before).where("before IS NULL OR before <> name")
    return runs.select("account_id", "name", F.col("start").alias("valid_from"), F.lead("start").over(in_order).alias("valid_to"))


def reconcile_billing_export(line_items: DataFrame, export: DataFrame) -> DataFrame:
    """Export cost against report cost per month, account, product and currency.

    Only linked line items of the export count, each distinct row once, and only
    report months that the export covers. Both sides are stacked and summed in one
    aggregation, so missing keys match each other and no account skews a join. A
    side without rows has a null cost.
    """
    linked = export.where("record_type = 'LinkedLineItem'").distinct()
    exported = linked.select(
        F.date_format(F.expr(utc_date_sql("billing_period_start")), "yyyy_MM").alias(PERIOD),
        F.expr(f"CASE WHEN linked_account_id IS NOT NULL THEN {pad_account_id_sql('linked_account_id')} END AS account_id"),
        "product_name",
        "currency_code",
        to_money(F.col("total_cost")).alias("exported"),
        F.lit(None).cast(MONEY).alias("reported"),
        F.lit(True).alias("in_export"),
    )
    reported = join_small(line_items, exported.select(PERIOD).distinct(), PERIOD, "left_semi").select(
        PERIOD,
        F.col(USAGE_ID).alias("account_id"),
        F.col("product_product_name").alias("product_name"),
        F.col("line_item_currency_code").alias("currency_code"),
        F.lit(None).cast(MONEY).alias("exported"),
        F.col(COST).alias("reported"),
        F.lit(False).alias("in_export"),
    )
    summed = exported.unionByName(reported).groupBy(*COMPARED_BY).agg(
        money_sum(F.col("exported")).alias("exported"),
        money_sum(F.col("reported")).alias("reported"),
        F.bool_or("in_export").alias("in_export"),
        F.bool_or(~F.col("in_export")).alias("in_report"),
    )
    status = (
        F.when(~F.col("in_report"), "only_export")
        .when(~F.col("in_export"), "only_report")
        .when(F.round("exported", 2) == F.round("reported", 2), "equal")
        .otherwise("different")
    )
    return summed.select(
        *COMPARED_BY,
        F.when(F.col("in_export"), F.col("exported")).alias("export_cost"),
        F.when(F.col("in_report"), F.col("reported")).alias("report_cost"),
        (F.col("reported") - F.col("exported")).cast(MONEY).alias("difference"),
        status.alias("status"),
    )


# Equivalent SQL (DuckDB dialect) over the billing export and the raw tables.
_PADDED = "lpad({c}, CAST(greatest(12, length({c})) AS INTEGER), '0')"

ACCOUNT_NAME_HISTORY_SQL = f"""
WITH named AS (
    SELECT payer_account_id AS id, payer_account_name AS name, billing_period_start AS start FROM billing_export
    UNION SELECT linked_account_id, linked_account_name, billing_period_start FROM billing_export
),
monthly AS (
    SELECT {_PADDED.format(c="id")} AS account_id, start, min(name) AS name FROM named
    WHERE id <> '' AND name <> '' GROUP BY ALL
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY start)
              - row_number() OVER (PARTITION BY account_id, name ORDER BY start) AS island
    FROM monthly
),
runs AS (SELECT account_id, name, min(start) AS valid_from FROM islands GROUP BY account_id, name, island)
SELECT *, (SELECT min(l.valid_from) FROM runs l WHERE l.account_id = r.account_id AND l.valid_from > r.valid_from) AS valid_to
FROM runs r"""

RECONCILE_BILLING_EXPORT_SQL = f"""
WITH {ingest.LINE_ITEMS_CTE},
exported AS (
    SELECT strftime(billing_period_start, '%Y_%m') AS period, {_PADDED.format(c="linked_account_id")} AS account_id,
           product_name, currency_code,
           CAST(coalesce(sum(CASE WHEN NOT isnan(total_cost) THEN CAST(total_cost AS DECIMAL(28,10)) END), 0) AS DECIMAL(28,10)) AS export_cost
    FROM (SELECT DISTINCT * FROM billing_export WHERE record_type = 'LinkedLineItem') GROUP BY 1, 2, 3, 4
),
reported AS (
    SELECT period, line_item_usage_account_id AS account_id, product_product_name AS product_name,
           line_item_currency_code AS currency_code, CAST(coalesce(sum({COST}), 0) AS DECIMAL(28,10)) AS report_cost
    FROM line_items WHERE period IN (SELECT period FROM exported) GROUP BY ALL
)
SELECT coalesce(e.period, r.period) AS period, coalesce(e.account_id, r.account_id) AS account_id,
       coalesce(e.product_name, r.product_name) AS product_name, coalesce(e.currency_code, r.currency_code) AS currency_code,
       export_cost, report_cost, CAST(coalesce(report_cost, 0) - coalesce(export_cost, 0) AS DECIMAL(28,10)) AS difference,
       CASE WHEN r.period IS NULL THEN 'only_export' WHEN e.period IS NULL THEN 'only_report'
            WHEN round(export_cost, 2) = round(report_cost, 2) THEN 'equal' ELSE 'different' END AS status
FROM exported e FULL JOIN reported r
  ON e.period = r.period AND e.account_id IS NOT DISTINCT FROM r.account_id
 AND e.product_name IS NOT DISTINCT FROM r.product_name AND e.currency_code IS NOT DISTINCT FROM r.currency_code"""

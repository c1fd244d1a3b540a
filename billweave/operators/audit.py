"""Where the reported cost goes: what is counted twice, and what never reaches an invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billweave.functions import money_sum, money_sum_if
from billweave.operators import accounts as acc
from billweave.operators import ingest
from billweave.operators import invoices as inv
from billweave.operators.rollup import any_missing_sql, key_missing, rollup_from_keyed
from billweave.schema import COST, ITEM_TYPE, KEPT_COLUMNS, MONEY, PERIOD, ROLLUP_KEYS, SOURCE_FILE, SPP, TENANT

SURPLUS_KEYS = [TENANT, PERIOD, "bill_invoice_id", ITEM_TYPE, "line_item_currency_code"]


def double_counted_cost(line_items: DataFrame) -> DataFrame:
    """Line items that stand in several files of a month, and what their surplus copies cost.

    Ingest removes repeats inside a file only, so all copies but one are surplus. Copies
    are merged by an aggregation over the whole row, which no single key can skew.
    """
    same = line_items.groupBy(TENANT, PERIOD, *KEPT_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.collect_set(SOURCE_FILE).alias("files")
    )
    surplus = (F.col("copies") - 1).cast("decimal(9,0)")
    # The first file of each line item carries its surplus; the others only name themselves.
    files = same.where("copies > 1").select(
        *SURPLUS_KEYS, surplus.alias("surplus"), COST, SPP, F.posexplode("files").alias("nth", SOURCE_FILE)
    )
    first = F.col("nth") == 0
    return files.groupBy(*SURPLUS_KEYS).agg(
        F.sum(F.when(first, F.col("surplus")).otherwise(F.lit(0))).cast("long").alias("surplus_rows"),
        money_sum_if(first, F.col(COST) * F.col("surplus")).alias("surplus_cost"),
        money_sum_if(first, F.col(SPP) * F.col("surplus")).alias("surplus_spp"),
        F.array_sort(F.collect_set(SOURCE_FILE)).alias("source_files"),
    )


BRIDGE_TYPES = {"charges": ["Usage", "Fee"], "credits": ["Credit"], "tax": ["Tax"], "refunds": ["Refund"]}
BRIDGE_COLUMNS = [
    "line_item_cost", "missing_key_cost", "unnamed_account_cost", *BRIDGE_TYPES, "other_cost", "discount_spp", "invoiced_total",
]


def invoice_bridge(keyed: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per tenant and month, the part of the cost in which every line item ends up, and the invoiced total.

    `keyed` are the line items' sums per rollup key, missing keys included. Each group
    belongs to exactly one part, so the parts add up to the cost of all line items.
    """
    rows = acc.check_dimension(dimension)
    lost, unnamed, item_type = F.expr(any_missing_sql(ROLLUP_KEYS)), key_missing("usage_account_name"), F.col(ITEM_TYPE)
    part = F.when(lost, "missing_key_cost").when(unnamed, "unnamed_account_cost")
    for name, types in BRIDGE_TYPES.items():
        part = part.when(item_type.isin(*types), name)
    parts = acc.enrich_accounts(keyed, dimension, rows).select(TENANT, PERIOD, COST, part.otherwise("other_cost").alias("part"))
    lines = inv.invoice_lines(acc.enrich_accounts(rollup_from_keyed(keyed), dimension, rows))
    invoiced = lines.select(TENANT, PERIOD, F.expr(f"stack(2, 'discount_spp', discount_spp, 'invoiced_total', total) AS (part, {COST})"))
    both = parts.select(TENANT, PERIOD, "part", COST).unionByName(invoiced)
    split = both.groupBy(TENANT, PERIOD).agg(
        *[money_sum_if(F.col("part") == name, F.col(COST)).alias(name) for name in BRIDGE_COLUMNS[1:]]
    )
    spent = [F.col(c) for c in BRIDGE_COLUMNS[1:-2]]
    total = sum(spent[1:], spent[0]).cast(MONEY)
    return split.withColumn("line_item_cost", total).select(TENANT, PERIOD, *BRIDGE_COLUMNS)


# Equivalent SQL (DuckDB dialect) over the raw tables and the account list.
DOUBLE_COUNTED_COST_SQL = f"""
WITH {ingest.LINE_ITEMS_CTE},
copies AS (
    SELECT tenant, period, {", ".join(KEPT_COLUMNS)}, count(*) - 1 AS surplus, list(source_file) AS files
    FROM line_items GROUP BY tenant, period, {", ".join(KEPT_COLUMNS)} HAVING count(*) > 1
)
SELECT {", ".join(SURPLUS_KEYS)}, CAST(sum(surplus) AS BIGINT) AS surplus_rows,
       CAST(coalesce(sum({COST} * surplus), 0) AS DECIMAL(28,10)) AS surplus_cost,
       CAST(coalesce(sum({SPP} * surplus), 0) AS DECIMAL(28,10)) AS surplus_spp,
       list_sort(list_distinct(flatten(list(files)))) AS source_files
FROM copies GROUP BY {", ".join(SURPLUS_KEYS)}"""

INVOICE_BRIDGE_SQL = f"""
WITH {inv.INVOICE_CTE},
per_month AS (SELECT tenant, period, sum({COST}) AS cost FROM line_items GROUP BY ALL),
kept AS (SELECT tenant, period, sum({COST}) AS cost FROM monthly_rollup GROUP BY ALL),
typed AS (
    SELECT tenant, period, sum({COST}) AS cost,
           sum({COST}) FILTER ({ITEM_TYPE} IN ('Usage', 'Fee')) AS charges, sum({COST}) FILTER ({ITEM_TYPE} = 'Credit') AS credits,
           sum({COST}) FILTER ({ITEM_TYPE} = 'Tax') AS tax, sum({COST}) FILTER ({ITEM_TYPE} = 'Refund') AS refunds,
           sum({COST}) FILTER ({ITEM_TYPE} NOT IN ('Usage', 'Fee', 'Credit', 'Tax', 'Refund')) AS other_cost
    FROM invoice_input GROUP BY ALL
),
invoiced AS (SELECT tenant, period, sum(discount_spp) AS discount_spp, sum(total) AS invoiced_total FROM invoice_lines GROUP BY ALL),
parts AS (
    SELECT m.tenant, m.period, m.cost AS line_item_cost, coalesce(m.cost, 0) - coalesce(k.cost, 0) AS missing_key_cost,
           coalesce(k.cost, 0) - coalesce(t.cost, 0) AS unnamed_account_cost,
           t.charges, t.credits, t.tax, t.refunds, t.other_cost, i.discount_spp, i.invoiced_total
    FROM per_month m LEFT JOIN kept k USING (tenant, period) LEFT JOIN typed t USING (tenant, period)
    LEFT JOIN invoiced i USING (tenant, period)
)
SELECT tenant, period, {", ".join(f"CAST(coalesce({c}, 0) AS DECIMAL(28,10)) AS {c}" for c in BRIDGE_COLUMNS)} FROM parts"""

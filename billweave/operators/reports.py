"""Spend reports over line items, the rollup, the enriched rollup and invoice lines.

Every report is a grouped sum: rows with a null grouping value are left out,
sums skip nulls and give 0 when nothing is summed, and text compares exactly.
Grouping always includes tenant and month unless the report spans history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billweave.functions import money_sum
from billweave.functions.sql import money_sum_if_sql, q
from billweave.functions.sql import money_sum_sql as money_sum_expr
from billweave.operators import accounts as accounts_sql
from billweave.operators import ingest as ingest_sql
from billweave.operators import invoices as invoices_sql
from billweave.operators import rollup as rollup_sql
from billweave.operators.rollup import any_null_sql, money_sum_sql, money_sums
from billweave.session import join_small
from billweave.schema import COST, DATE_COLUMNS, INVOICE_MEASURES, ITEM_TYPE, MONEY, PERIOD, SPP, TENANT, USAGE_ID


COST_SUM = money_sum_expr(q(COST))


def grouped_cost(rows: DataFrame, keys: list[str], name: str = "cost") -> DataFrame:
    """Cost summed per value of `keys`, rows with a null key left out."""
    return rows.where(f"NOT {any_null_sql(keys)}").groupBy(*keys).agg(F.expr(f"{COST_SUM} AS {q(name)}"))


def total_cost(line_items: DataFrame) -> DataFrame:
    """Total line-item cost per tenant and month."""
    return grouped_cost(line_items, [TENANT, PERIOD])


def cost_by_product(line_items: DataFrame) -> DataFrame:
    """Cost per product, as on the consolidated bill."""
    return grouped_cost(line_items, [TENANT, PERIOD, "product_product_name"])


def cost_by_account(line_items: DataFrame) -> DataFrame:
    """Cost per usage account."""
    return grouped_cost(line_items, [TENANT, PERIOD, USAGE_ID])


def cost_by_account_product(line_items: DataFrame) -> DataFrame:
    """Cost per usage account and product."""
    return grouped_cost(line_items, [TENANT, PERIOD, USAGE_ID, "product_product_name"])


def cost_by_account_product_currency(line_items: DataFrame) -> DataFrame:
    """Cost per usage account, product and currency; currencies are never mixed."""
    return grouped_cost(
        line_items, [TENANT, PERIOD, USAGE_ID, "product_product_name", "line_item_currency_code"]
    )


ENTITY_PRODUCT_CODE_KEYS = [
    TENANT,
    PERIOD,
    "bill_invoicing_entity",
    "bill_payer_account_id",
    USAGE_ID,
    ITEM_TYPE,
    "line_item_product_code",
    "line_item_currency_code",
]


def cost_by_entity_product_code(line_items: DataFrame) -> DataFrame:
    """Cost by invoicing entity, payer, usage account, item type, product code and currency."""
    return grouped_cost(line_items, ENTITY_PRODUCT_CODE_KEYS)


def cost_by_currency(line_items: DataFrame) -> DataFrame:
    """Cost and line item count per tenant, month and currency: what each currency bills."""
    keys = [TENANT, PERIOD, "line_item_currency_code"]
    return (
        line_items.where(f"NOT {any_null_sql(keys)}")
        .groupBy(*keys)
        .agg(F.expr(f"{COST_SUM} AS cost"), F.expr("count(1) AS line_items"))
    )


def usage_outside_period(line_items: DataFrame) -> DataFrame:
    """Line items whose usage lies outside their billing period, per tenant, month and type.

    A row with any of the four dates null is left out; a null type is its own group.
    """
    dates_present = " AND ".join(f"{q(c)} IS NOT NULL" for c in DATE_COLUMNS)
    outside = (
        f"{dates_present} AND (line_item_usage_start_date < bill_billing_period_start_date"
        " OR line_item_usage_end_date > bill_billing_period_end_date)"
    )
    return (
        line_items.where(outside)
        .groupBy(TENANT, PERIOD, ITEM_TYPE)
        .agg(F.expr("count(1) AS rows"), F.expr(f"{COST_SUM} AS cost"))
    )


def invoice_cost_by_name_product(enriched: DataFrame, invoice_id: str) -> DataFrame:
    """One invoice's cost by usage account name and product, every item type included."""
    rows = enriched.where(F.col("bill_invoice_id") == invoice_id)
    return grouped_cost(rows, ["usage_account_name", "product_product_name"])


def cost_by_invoice_account_type(enriched: DataFrame) -> DataFrame:
    """Cost and SPP discount per invoice, usage account (id and name) and item type."""
    keys = [TENANT, PERIOD, "bill_invoice_id", USAGE_ID, "usage_account_name", ITEM_TYPE]
    return (
        enriched.where(f"NOT {any_null_sql(keys)}")
        .groupBy(*keys)
        .agg(F.expr(f"{COST_SUM} AS cost"), F.expr(f"{money_sum_expr(q(SPP))} AS spp"))
    )


def invoice_components(rollup: DataFrame, invoice_id: str | None = None) -> DataFrame:
    """Each invoice's components straight from the rollup, SPP as a plain sum."""
    rows = rollup if invoice_id is None else rollup.where(F.col("bill_invoice_id") == invoice_id)
    t, cost = q(ITEM_TYPE), q(COST)
    parts = {
        "usage": f"{t} = 'Usage'",
        "charges": f"{t} IN ('Usage', 'Fee')",
        "tax": f"{t} = 'Tax'",
        "credits": f"{t} = 'Credit'",
        "charges_and_tax": f"{t} IN ('Usage', 'Fee', 'Tax')",
    }
    return rows.groupBy(TENANT, PERIOD, "bill_invoice_id").agg(
        *[F.expr(f"{money_sum_if_sql(cond, cost)} AS {name}") for name, cond in parts.items()],
        F.expr(f"{money_sum_expr(q(SPP))} AS discount_spp"),
    )


def _measure_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*money_sums(INVOICE_MEASURES))


def single_invoice_totals(lines: DataFrame, invoice_id: str | None = None) -> DataFrame:
    """The five measures summed over one invoice's lines, or over all lines; zeros if none."""
    rows = lines if invoice_id is None else lines.where(F.col("bill_invoice_id") == invoice_id)
    return rows.agg(*money_sums(INVOICE_MEASURES))


def totals_by_invoice(lines: DataFrame) -> DataFrame:
    """The five measures per invoice."""
    return _measure_sums(lines, [TENANT, PERIOD, "bill_invoice_id"])


def totals_by_invoice_account(lines: DataFrame) -> DataFrame:
    """The five measures per invoice, billing period and usage account name."""
    keys = [
        TENANT,
        PERIOD,
        "bill_invoice_id",
        "bill_billing_period_start_date",
        "bill_billing_period_end_date",
        "usage_account_name",
    ]
    return _measure_sums(lines, keys)


def negative_usage(enriched: DataFrame, invoice_id: str | None = None) -> DataFrame:
    """Usage rows with cost below zero, for one invoice or all."""
    rows = enriched.where((F.col(ITEM_TYPE) == "Usage") & (F.col(COST) < 0))
    return rows if invoice_id is None else rows.where(F.col("bill_invoice_id") == invoice_id)


def unnamed_usage_accounts(enriched: DataFrame) -> DataFrame:
    """Usage accounts with no name, whose cost never reaches an invoice."""
    return (
        enriched.where(F.col("usage_account_name").isNull())
        .groupBy(TENANT, PERIOD, USAGE_ID)
        .agg(F.count(F.lit(1)).alias("rollup_rows"), money_sum(F.col(COST)).alias("lost_cost"))
    )


def account_present(rollup: DataFrame, ids: DataFrame) -> DataFrame:
    """Whether each given id (one column `account_id`) occurs as a usage account.

    The ids are the small side: the rollup is narrowed to them, so it is
    computed once and at most one row per given id is left to match.
    """
    given = ids.select("account_id").distinct()
    usage = rollup.select(F.col(USAGE_ID).alias("account_id"))
    found = join_small(usage, given, "account_id", "left_semi").distinct().withColumn("_found", F.lit(True))
    return given.join(found, "account_id", "left").select(
        "account_id", F.col("_found").isNotNull().alias("present")
    )


def spend_by_account_month(lines: DataFrame) -> DataFrame:
    """Monthly spend per usage account, with the change from its previous billed month.

    The window runs over one row per account and month, so its partitions hold
    an account's months, not its line items.
    """
    keys = [TENANT, USAGE_ID, "usage_account_name"]
    monthly = lines.groupBy(*keys, PERIOD).agg(money_sum(F.col("total")).alias("total"))
    w = Window.partitionBy(*keys).orderBy(PERIOD)
    previous = F.lag("total").over(w)
    return monthly.select(
        *keys,
        PERIOD,
        "total",
        previous.alias("previous_total"),
    ).withColumn("change", (F.col("total") - F.col("previous_total")).cast(MONEY))


def invoice_cross_check(rollup: DataFrame, lines: DataFrame) -> DataFrame:
    """Each invoice's totals from the rollup next to the sums of its invoice lines."""
    keys = [TENANT, PERIOD, "bill_invoice_id"]
    from_rollup = invoice_components(rollup).select(
        *keys,
        F.col("charges").alias("rollup_charges"),
        F.col("tax").alias("rollup_tax"),
        F.col("credits").alias("rollup_credits"),
        F.col("discount_spp").alias("rollup_spp"),
    )
    from_lines = lines.groupBy(*keys).agg(
        money_sum(F.col("charges")).alias("lines_charges"),
        money_sum(F.col("tax")).alias("lines_tax"),
        money_sum(F.col("credits")).alias("lines_credits"),
        money_sum(F.col("discount_spp")).alias("lines_spp"),
    )
    both = from_rollup.join(from_lines, keys, "full")
    zero = F.lit(0).cast(MONEY)
    pairs = ["charges", "tax", "credits", "spp"]
    cols = []
    for p in pairs:
        cols += [
            F.coalesce(F.col(f"rollup_{p}"), zero).alias(f"rollup_{p}"),
            F.coalesce(F.col(f"lines_{p}"), zero).alias(f"lines_{p}"),
        ]
    out = both.select(*keys, *cols)
    equal = None
    for p in pairs:
        same = F.col(f"rollup_{p}") == F.col(f"lines_{p}")
        equal = same if equal is None else equal & same
    return out.withColumn("equal", equal)


def run_summary(raw_files: DataFrame, line_item_counts: DataFrame, rollup: DataFrame, lines: DataFrame) -> DataFrame:
    """Per tenant and month: raw rows, line items, rollup rows, invoice lines and invoiced total.

    `raw_files` holds one row per raw file with its period and raw_rows, and
    `line_item_counts` one row per month with its count of line items. Each
    stage is counted by its own aggregation and the small results are joined.
    """
    keys = [TENANT, PERIOD]
    raw = raw_files.groupBy(*keys).agg(F.sum("raw_rows").cast("long").alias("raw_rows"))
    items = line_item_counts.select(*keys, "line_items")
    rolled = rollup.groupBy(*keys).agg(F.count(F.lit(1)).alias("rollup_rows"))
    invoiced = lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("invoice_lines"), money_sum(F.col("total")).alias("total")
    )
    out = raw.join(items, keys, "left").join(rolled, keys, "left").join(invoiced, keys, "left")
    return out.select(
        *keys,
        "raw_rows",
        F.coalesce("line_items", F.lit(0)).cast("long").alias("line_items"),
        F.coalesce("rollup_rows", F.lit(0)).cast("long").alias("rollup_rows"),
        F.coalesce("invoice_lines", F.lit(0)).cast("long").alias("invoice_lines"),
        F.coalesce("total", F.lit(0)).cast(MONEY).alias("total"),
    )


# Equivalent SQL (DuckDB dialect), building on the common table expressions of
# the line items, the rollup, the enriched rollup and the invoice lines.
def _grouped_cost_sql(keys: list[str], name: str = "cost") -> str:
    return f"""WITH {ingest_sql.LINE_ITEMS_CTE}
SELECT {", ".join(keys)}, {money_sum_sql(COST, name)}
FROM line_items WHERE {" AND ".join(f"{k} IS NOT NULL" for k in keys)}
GROUP BY {", ".join(keys)}"""


TOTAL_COST_SQL = _grouped_cost_sql([TENANT, PERIOD])
COST_BY_PRODUCT_SQL = _grouped_cost_sql([TENANT, PERIOD, "product_product_name"])
COST_BY_ACCOUNT_SQL = _grouped_cost_sql([TENANT, PERIOD, USAGE_ID])
COST_BY_ACCOUNT_PRODUCT_SQL = _grouped_cost_sql([TENANT, PERIOD, USAGE_ID, "product_product_name"])
COST_BY_ACCOUNT_PRODUCT_CURRENCY_SQL = _grouped_cost_sql(
    [TENANT, PERIOD, USAGE_ID, "product_product_name", "line_item_currency_code"]
)
COST_BY_ENTITY_PRODUCT_CODE_SQL = _grouped_cost_sql(ENTITY_PRODUCT_CODE_KEYS)

USAGE_OUTSIDE_PERIOD_SQL = f"""WITH {ingest_sql.LINE_ITEMS_CTE}
SELECT tenant, period, line_item_line_item_type, count(*) AS rows, {money_sum_sql(COST, "cost")}
FROM line_items
WHERE line_item_usage_start_date IS NOT NULL AND line_item_usage_end_date IS NOT NULL
  AND bill_billing_period_start_date IS NOT NULL AND bill_billing_period_end_date IS NOT NULL
  AND (line_item_usage_start_date < bill_billing_period_start_date
       OR line_item_usage_end_date > bill_billing_period_end_date)
GROUP BY tenant, period, line_item_line_item_type"""

_FIRST_INVOICE_SQL = f"""(SELECT min(bill_invoice_id) FROM (
    SELECT bill_invoice_id FROM cur_lines UNION ALL SELECT bill_invoice_id FROM cur_lines_legacy
) WHERE {rollup_sql.null_token_sql("bill_invoice_id")} IS NOT NULL)"""

INVOICE_DETAIL_SQL = f"""WITH {accounts_sql.ENRICHED_CTE}
SELECT * FROM enriched WHERE bill_invoice_id = {_FIRST_INVOICE_SQL}"""

INVOICE_COST_BY_NAME_PRODUCT_SQL = f"""WITH {accounts_sql.ENRICHED_CTE}
SELECT usage_account_name, product_product_name, {money_sum_sql(COST, "cost")}
FROM enriched
WHERE bill_invoice_id = {_FIRST_INVOICE_SQL}
  AND usage_account_name IS NOT NULL AND product_product_name IS NOT NULL
GROUP BY usage_account_name, product_product_name"""

COST_BY_INVOICE_ACCOUNT_TYPE_SQL = f"""WITH {accounts_sql.ENRICHED_CTE}
SELECT tenant, period, bill_invoice_id, {USAGE_ID}, usage_account_name, {ITEM_TYPE},
       {money_sum_sql(COST, "cost")}, {money_sum_sql(SPP, "spp")}
FROM enriched
WHERE bill_invoice_id IS NOT NULL AND {USAGE_ID} IS NOT NULL AND usage_account_name IS NOT NULL
  AND {ITEM_TYPE} IS NOT NULL
GROUP BY ALL"""

_COMPONENTS_SELECT = f"""SELECT tenant, period, bill_invoice_id,
       {money_sum_sql(f"CASE WHEN {ITEM_TYPE} = 'Usage' THEN {COST} END", "usage")},
       {money_sum_sql(f"CASE WHEN {ITEM_TYPE} IN ('Usage', 'Fee') THEN {COST} END", "charges")},
       {money_sum_sql(f"CASE WHEN {ITEM_TYPE} = 'Tax' THEN {COST} END", "tax")},
       {money_sum_sql(f"CASE WHEN {ITEM_TYPE} = 'Credit' THEN {COST} END", "credits")},
       {money_sum_sql(f"CASE WHEN {ITEM_TYPE} IN ('Usage', 'Fee', 'Tax') THEN {COST} END", "charges_and_tax")},
       {money_sum_sql(SPP, "discount_spp")}
FROM monthly_rollup GROUP BY tenant, period, bill_invoice_id"""

INVOICE_COMPONENTS_SQL = f"WITH {rollup_sql.ROLLUP_CTE}\n{_COMPONENTS_SELECT}"

_MEASURES_SQL = ", ".join(money_sum_sql(m) for m in INVOICE_MEASURES)

SINGLE_INVOICE_TOTALS_SQL = f"WITH {invoices_sql.INVOICE_CTE}\nSELECT {_MEASURES_SQL} FROM invoice_lines"

TOTALS_BY_INVOICE_SQL = f"""WITH {invoices_sql.INVOICE_CTE}
SELECT tenant, period, bill_invoice_id, {_MEASURES_SQL} FROM invoice_lines GROUP BY ALL"""

TOTALS_BY_INVOICE_ACCOUNT_SQL = f"""WITH {invoices_sql.INVOICE_CTE}
SELECT tenant, period, bill_invoice_id, bill_billing_period_start_date, bill_billing_period_end_date,
       usage_account_name, {_MEASURES_SQL}
FROM invoice_lines GROUP BY ALL"""

NEGATIVE_USAGE_SQL = f"""WITH {accounts_sql.ENRICHED_CTE}
SELECT * FROM enriched WHERE {ITEM_TYPE} = 'Usage' AND {COST} < 0"""

UNNAMED_USAGE_ACCOUNTS_SQL = f"""WITH {accounts_sql.ENRICHED_CTE}
SELECT tenant, period, {USAGE_ID}, count(*) AS rollup_rows, {money_sum_sql(COST, "lost_cost")}
FROM enriched WHERE usage_account_name IS NULL GROUP BY ALL"""

ACCOUNT_PRESENT_SQL = f"""WITH {rollup_sql.ROLLUP_CTE}, {accounts_sql.DIMENSION_CTE}
SELECT DISTINCT d.account_id,
       d.account_id IN (SELECT {USAGE_ID} FROM monthly_rollup) AS present
FROM dimension d"""

SPEND_BY_ACCOUNT_MONTH_SQL = f"""WITH {invoices_sql.INVOICE_CTE},
monthly AS (
    SELECT tenant, {USAGE_ID}, usage_account_name, period, {money_sum_sql("total")}
    FROM invoice_lines GROUP BY ALL
)
SELECT *, CAST(total - previous_total AS DECIMAL(28,10)) AS change FROM (
    SELECT *, lag(total) OVER (PARTITION BY tenant, {USAGE_ID}, usage_account_name ORDER BY period)
              AS previous_total
    FROM monthly
)"""

INVOICE_CROSS_CHECK_SQL = f"""WITH {invoices_sql.INVOICE_CTE},
components AS ({_COMPONENTS_SELECT}),
line_sums AS (
    SELECT tenant, period, bill_invoice_id, {money_sum_sql("charges")}, {money_sum_sql("tax")},
           {money_sum_sql("credits")}, {money_sum_sql("discount_spp")}
    FROM invoice_lines GROUP BY ALL
),
both_sides AS (
    SELECT coalesce(c.tenant, l.tenant) AS tenant, coalesce(c.period, l.period) AS period,
           coalesce(c.bill_invoice_id, l.bill_invoice_id) AS bill_invoice_id,
           coalesce(c.charges, 0) AS rollup_charges, coalesce(l.charges, 0) AS lines_charges,
           coalesce(c.tax, 0) AS rollup_tax, coalesce(l.tax, 0) AS lines_tax,
           coalesce(c.credits, 0) AS rollup_credits, coalesce(l.credits, 0) AS lines_credits,
           coalesce(c.discount_spp, 0) AS rollup_spp, coalesce(l.discount_spp, 0) AS lines_spp
    FROM components c FULL JOIN line_sums l
      ON c.tenant = l.tenant AND c.period = l.period AND c.bill_invoice_id = l.bill_invoice_id
)
SELECT *, rollup_charges = lines_charges AND rollup_tax = lines_tax AND rollup_credits = lines_credits
          AND rollup_spp = lines_spp AS equal
FROM both_sides"""

RUN_SUMMARY_SQL = f"""WITH {invoices_sql.INVOICE_CTE},
raw AS (
    SELECT tenant, {ingest_sql.PERIOD_SQL} AS period, count(*) AS raw_rows
    FROM (SELECT tenant, source_file FROM cur_lines UNION ALL SELECT tenant, source_file FROM cur_lines_legacy)
    GROUP BY ALL
),
items AS (SELECT tenant, period, count(*) AS n FROM line_items GROUP BY ALL),
rolled AS (SELECT tenant, period, count(*) AS n FROM monthly_rollup GROUP BY ALL),
invoiced AS (SELECT tenant, period, count(*) AS n, sum(total) AS total FROM invoice_lines GROUP BY ALL)
SELECT r.tenant, r.period, CAST(r.raw_rows AS BIGINT) AS raw_rows,
       CAST(coalesce(i.n, 0) AS BIGINT) AS line_items, CAST(coalesce(o.n, 0) AS BIGINT) AS rollup_rows,
       CAST(coalesce(v.n, 0) AS BIGINT) AS invoice_lines, CAST(coalesce(v.total, 0) AS DECIMAL(28,10)) AS total
FROM raw r
LEFT JOIN items i ON r.tenant = i.tenant AND r.period = i.period
LEFT JOIN rolled o ON r.tenant = o.tenant AND r.period = o.period
LEFT JOIN invoiced v ON r.tenant = v.tenant AND r.period = v.period"""

COST_BY_CURRENCY_SQL = f"""WITH {ingest_sql.LINE_ITEMS_CTE}
SELECT tenant, period, line_item_currency_code, {money_sum_sql(COST, "cost")}, count(*) AS line_items
FROM line_items WHERE line_item_currency_code IS NOT NULL
GROUP BY tenant, period, line_item_currency_code"""

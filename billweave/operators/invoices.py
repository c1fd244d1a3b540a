"""Invoice lines from the enriched rollup.

Per invoice key and item type t, C_t and S_t are the sums of cost and SPP
discount. Then

    charges      = C_Usage + C_Fee
    credits      = C_Credit
    tax          = C_Tax
    discount_spp = sum of the distinct values among the S_t
    total        = charges + discount_spp + credits + tax

Refunds and unlisted item types add no cost, but their S_t count. Equal S_t
of two types count once: that is the established rule, and a plain sum is an
option. The job is two aggregations, the second over the much smaller
per-type subtotals; the pivot and its collapse are kept as separate,
equivalent operators for inspection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billweave.functions import money_sum, money_sum_if, null_if_token
from billweave.functions.sql import MONEY_SQL, money_sum_if_sql, q
from billweave.functions.sql import money_sum_sql as money_sum_expr
from billweave.operators import accounts as accounts_sql
from billweave.operators.rollup import any_missing_sql, money_sum_sql, money_sums, null_token_sql
from billweave.schema import COST, ITEM_TYPE, MONEY, PERIOD, SPP, TENANT, InvoiceOptions

LINE_KEYS = [TENANT, PERIOD, *InvoiceOptions().keys]


def line_keys(options: InvoiceOptions = InvoiceOptions()) -> list[str]:
    """Tenant, month and the invoice keys."""
    return [TENANT, PERIOD, *options.keys]


def invoice_rows(enriched: DataFrame, options: InvoiceOptions = InvoiceOptions()) -> DataFrame:
    """Enriched rows that feed invoices: rows with a missing key left out.

    An empty or NA-like account name counts as missing. With the "keep" option
    such names become null and the rows stay, as lines of their own.
    """
    if options.null_keys == "drop":
        return enriched.where(f"NOT {any_missing_sql(line_keys(options))}")
    return enriched.withColumn("usage_account_name", null_if_token(F.col("usage_account_name")))


def subtotals_by_item_type(enriched: DataFrame, options: InvoiceOptions = InvoiceOptions()) -> DataFrame:
    """Cost and SPP discount summed per invoice key and item type."""
    rows = invoice_rows(enriched, options)
    if options.null_keys == "drop":
        rows = rows.where(f"{q(ITEM_TYPE)} IS NOT NULL")
    return rows.groupBy(*line_keys(options), ITEM_TYPE).agg(*money_sums([COST, SPP]))


SUM_OF_DISTINCT_SPP_SQL = (
    f"aggregate(collect_set({q(SPP)}), CAST(0 AS {MONEY_SQL}), (acc, x) -> CAST(acc + x AS {MONEY_SQL}))"
)

TOTAL_SQL = f"CAST(charges + discount_spp + credits + tax AS {MONEY_SQL})"


def _measures(subtotals: DataFrame, options: InvoiceOptions) -> DataFrame:
    """Second aggregation: the five measures per invoice key from per-type subtotals."""
    if options.discount == "sum":
        spp = money_sum_expr(q(SPP))
    elif options.discount == "sum_distinct":
        spp = SUM_OF_DISTINCT_SPP_SQL
    else:
        raise ValueError(f"unknown discount rule: {options.discount}")
    t, cost = q(ITEM_TYPE), q(COST)
    charges = money_sum_if_sql(f"{t} IN ('Usage', 'Fee')", cost)
    credits = money_sum_if_sql(f"{t} = 'Credit'", cost)
    tax = money_sum_if_sql(f"{t} = 'Tax'", cost)
    agg = subtotals.groupBy(*line_keys(options)).agg(
        F.expr(f"{charges} AS charges"),
        F.expr(f"{spp} AS discount_spp"),
        F.expr(f"{credits} AS credits"),
        F.expr(f"{tax} AS tax"),
    )
    return agg.selectExpr("*", f"{TOTAL_SQL} AS total")


def invoice_lines(enriched: DataFrame, options: InvoiceOptions = InvoiceOptions()) -> DataFrame:
    """One invoice line per key with charges, discount_spp, credits, tax and total."""
    return _measures(subtotals_by_item_type(enriched, options), options)


def item_type_pivot(subtotals: DataFrame, options: InvoiceOptions = InvoiceOptions()) -> DataFrame:
    """One row per (invoice key, SPP subtotal) with a cost column per listed item type.

    The pivot values are given, so no job runs to discover them; rows of
    unlisted types still appear, with zeros.
    """
    keys = [*line_keys(options), SPP]
    t = F.col(ITEM_TYPE)
    return subtotals.groupBy(*keys).agg(
        *[money_sum_if(t == v, F.col(COST)).alias(v) for v in options.item_types]
    )


def collapse_pivot(pivot: DataFrame, options: InvoiceOptions = InvoiceOptions()) -> DataFrame:
    """Sum the pivot back to one row per invoice key: SPP and each item type's cost."""
    return pivot.groupBy(*line_keys(options)).agg(
        *[money_sum(F.col(c)).alias(c) for c in [SPP, *options.item_types]]
    )


def lines_from_collapsed(collapsed: DataFrame, options: InvoiceOptions = InvoiceOptions()) -> DataFrame:
    """Invoice measures from a collapsed pivot."""
    charges = (F.col("Usage") + F.col("Fee")).cast(MONEY)
    out = collapsed.select(
        *line_keys(options),
        charges.alias("charges"),
        F.col(SPP).cast(MONEY).alias("discount_spp"),
        F.col("Credit").cast(MONEY).alias("credits"),
        F.col("Tax").cast(MONEY).alias("tax"),
    )
    total = (F.col("charges") + F.col("discount_spp") + F.col("credits") + F.col("tax")).cast(MONEY)
    return out.withColumn("total", total)


def discount_rule_differences(enriched: DataFrame, options: InvoiceOptions = InvoiceOptions()) -> DataFrame:
    """Invoice lines whose SPP discount differs between the distinct-subtotal rule and a plain sum."""
    subtotals = subtotals_by_item_type(enriched, options)
    both = subtotals.groupBy(*line_keys(options)).agg(
        F.expr(f"{SUM_OF_DISTINCT_SPP_SQL} AS discount_spp"),
        F.expr(f"{money_sum_expr(q(SPP))} AS discount_spp_sum"),
    )
    return both.where("discount_spp <> discount_spp_sum")


def currency_mixed_lines(enriched: DataFrame, options: InvoiceOptions = InvoiceOptions()) -> DataFrame:
    """Invoice lines whose rows carry more than one currency, with the sorted codes.

    Codes are made distinct per key first, so the list built per key holds one
    entry per currency, never one per row.
    """
    rows = invoice_rows(enriched, options).where(F.col("line_item_currency_code").isNotNull())
    codes = rows.select(*line_keys(options), "line_item_currency_code").distinct()
    return (
        codes.groupBy(*line_keys(options))
        .agg(
            F.array_sort(F.collect_list("line_item_currency_code")).alias("currencies"),
            F.count(F.lit(1)).cast("int").alias("currency_count"),
        )
        .where(F.col("currency_count") > 1)
    )


# Equivalent SQL (DuckDB dialect), building on the enriched rollup's common table expression.
_MONEY = "DECIMAL(28,10)"


def invoice_cte(keys: list[str]) -> str:
    """DuckDB common table expressions up to `invoice_lines`, for the given line keys."""
    keys_sql = ", ".join(keys)
    return f"""{accounts_sql.ENRICHED_CTE},
invoice_input AS (
    SELECT * REPLACE ({null_token_sql("usage_account_name")} AS usage_account_name)
    FROM enriched
    WHERE {" AND ".join(f"{k} IS NOT NULL" for k in keys if k != "usage_account_name")}
      AND {null_token_sql("usage_account_name")} IS NOT NULL
),
subtotals AS (
    SELECT {keys_sql}, line_item_line_item_type,
           {money_sum_sql("line_item_unblended_cost")}, {money_sum_sql("discount_spp_discount")}
    FROM invoice_input WHERE line_item_line_item_type IS NOT NULL
    GROUP BY {keys_sql}, line_item_line_item_type
),
measures AS (
    SELECT {keys_sql},
           {money_sum_sql("CASE WHEN line_item_line_item_type IN ('Usage', 'Fee') THEN line_item_unblended_cost END", "charges")},
           CAST(coalesce(sum(DISTINCT discount_spp_discount), 0) AS {_MONEY}) AS discount_spp,
           {money_sum_sql("CASE WHEN line_item_line_item_type = 'Credit' THEN line_item_unblended_cost END", "credits")},
           {money_sum_sql("CASE WHEN line_item_line_item_type = 'Tax' THEN line_item_unblended_cost END", "tax")},
           {money_sum_sql("discount_spp_discount", "discount_spp_sum")}
    FROM subtotals GROUP BY {keys_sql}
),
invoice_lines AS (
    SELECT {keys_sql}, charges, discount_spp, credits, tax,
           CAST(charges + discount_spp + credits + tax AS {_MONEY}) AS total
    FROM measures
)"""


_KEYS_SQL = ", ".join(LINE_KEYS)
INVOICE_CTE = invoice_cte(LINE_KEYS)

INVOICE_LINES_SQL = f"WITH {INVOICE_CTE}\nSELECT * FROM invoice_lines"

SUBTOTALS_BY_ITEM_TYPE_SQL = f"WITH {INVOICE_CTE}\nSELECT * FROM subtotals"

_PIVOT_CTE = f"""{INVOICE_CTE},
type_pivot AS (
    SELECT {_KEYS_SQL}, discount_spp_discount,
           {", ".join(money_sum_sql(f"CASE WHEN line_item_line_item_type = '{t}' THEN line_item_unblended_cost END", t) for t in InvoiceOptions().item_types)}
    FROM subtotals GROUP BY {_KEYS_SQL}, discount_spp_discount
)"""

ITEM_TYPE_PIVOT_SQL = f"WITH {_PIVOT_CTE}\nSELECT * FROM type_pivot"

COLLAPSE_PIVOT_SQL = f"""WITH {_PIVOT_CTE}
SELECT {_KEYS_SQL}, {", ".join(money_sum_sql(c) for c in ["discount_spp_discount", *InvoiceOptions().item_types])}
FROM type_pivot GROUP BY {_KEYS_SQL}"""

DISCOUNT_RULE_DIFFERENCES_SQL = f"""WITH {INVOICE_CTE}
SELECT {_KEYS_SQL}, discount_spp, discount_spp_sum FROM measures WHERE discount_spp <> discount_spp_sum"""

CURRENCY_MIXED_LINES_SQL = f"""WITH {INVOICE_CTE}
SELECT {_KEYS_SQL}, list_sort(list(DISTINCT line_item_currency_code)) AS currencies,
       CAST(count(DISTINCT line_item_currency_code) AS INTEGER) AS currency_count
FROM invoice_input WHERE line_item_currency_code IS NOT NULL
GROUP BY {_KEYS_SQL} HAVING count(DISTINCT line_item_currency_code) > 1"""

# Invoice lines that keep currencies apart: the currency is one more key.
CURRENCY_OPTIONS = InvoiceOptions(keys=(*InvoiceOptions().keys, "line_item_currency_code"))

INVOICE_LINES_BY_CURRENCY_SQL = (
    f"WITH {invoice_cte(line_keys(CURRENCY_OPTIONS))}\nSELECT * FROM invoice_lines"
)

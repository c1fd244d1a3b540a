"""Repair: invoice ids and product names that line items lack, filled in from other line items."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billweave.functions import null_if_token
from billweave.operators import ingest
from billweave.operators.rollup import null_token_sql
from billweave.schema import PAYER_ID, PERIOD, TENANT
from billweave.session import join_small

INVOICE, PRODUCT, CODE = "bill_invoice_id", "product_product_name", "line_item_product_code"
ENTITIES = ["bill_billing_entity", "bill_invoicing_entity"]
# Line items that agree in these are billed together, on one invoice as a rule.
BILLED_WITH = [TENANT, PERIOD, PAYER_ID, *ENTITIES]


def repair_line_items(line_items: DataFrame) -> DataFrame:
    """Line items with missing invoice ids and product names filled in, and what was done in `repair`.

    Text that is null, empty or NA-like is missing. An invoice id comes from the line items
    billed together with this one, if they carry exactly one. A product name is the one that
    most line items with the same product code carry; of equally common ones, the first in
    order. What can't be found stays as it was. A repaired table stays the same when repaired
    again, but for `repair`.

    What is known is counted first, so the lookup tables hold a row per bill and per product.
    """
    texts = {c: null_if_token(F.col(c)) for c in [*ENTITIES, INVOICE, PRODUCT, CODE]}
    known = line_items.withColumns(texts).groupBy(*BILLED_WITH, INVOICE, PRODUCT, CODE).count().checkpoint()
    invoices = (
        known.groupBy(*[F.col(c).alias(f"with_{c}") for c in BILLED_WITH])
        .agg(F.min(INVOICE).alias("found_invoice"), F.max(INVOICE).alias("last_invoice"))
        .where("found_invoice = last_invoice")
        .drop("last_invoice")
    )
    per_name = known.where(F.col(CODE).isNotNull() & F.col(PRODUCT).isNotNull()).groupBy(CODE, PRODUCT).agg(F.sum("count").alias("lines"))
    most_first = F.struct(-F.col("lines"), F.col(PRODUCT).alias("name"))
    products = per_name.groupBy(F.col(CODE).alias("with_code")).agg(F.min(most_first)["name"].alias("found_product"))

    together = reduce(lambda a, b: a & b, [texts.get(c, F.col(c)).eqNullSafe(F.col(f"with_{c}")) for c in BILLED_WITH])
    found = join_small(line_items, invoices, together)
    found = join_small(found, products, F.col(CODE) == F.col("with_code"))
    filled = {c: F.coalesce(texts[c], F.col(value), F.col(c)) for c, value in [(INVOICE, "found_invoice"), (PRODUCT, "found_product")]}
    complete = texts[INVOICE].isNotNull() & texts[PRODUCT].isNotNull()
    incomplete = null_if_token(filled[INVOICE]).isNull() | null_if_token(filled[PRODUCT]).isNull()
    repair = F.when(complete, "complete").when(incomplete, "incomplete").otherwise("repaired")
    return found.select(*[filled.get(c, F.col(c)).alias(c) for c in line_items.columns], repair.alias("repair"))


# Equivalent SQL (DuckDB dialect) over the raw tables.
REPAIR_LINE_ITEMS_SQL = f"""
WITH {ingest.LINE_ITEMS_CTE},
clean AS (
    SELECT *, {null_token_sql(INVOICE)} AS invoice, {null_token_sql(PRODUCT)} AS product, {null_token_sql(CODE)} AS code,
           concat_ws('|', tenant, period, {PAYER_ID}, coalesce({null_token_sql(ENTITIES[0])}, '-'), coalesce({null_token_sql(ENTITIES[1])}, '-')) AS bill
    FROM line_items
),
invoices AS (SELECT bill, any_value(invoice) AS found FROM clean GROUP BY bill HAVING count(DISTINCT invoice) = 1),
products AS (
    SELECT code, product AS found FROM clean WHERE code IS NOT NULL AND product IS NOT NULL GROUP BY code, product
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, product) = 1
)
SELECT c.* EXCLUDE (invoice, product, code, bill)
       REPLACE (coalesce(invoice, i.found, {INVOICE}) AS {INVOICE}, coalesce(product, p.found, {PRODUCT}) AS {PRODUCT}),
       CASE WHEN coalesce(invoice, i.found) IS NULL OR coalesce(product, p.found) IS NULL THEN 'incomplete'
            WHEN invoice IS NULL OR product IS NULL THEN 'repaired' ELSE 'complete' END AS repair
FROM clean c LEFT JOIN invoices i USING (bill) LEFT JOIN products p ON c.code = p.code"""

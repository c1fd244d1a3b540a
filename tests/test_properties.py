"""Invoice properties on generated rows, checked against a brute-force computation in Python."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from billweave.operators.accounts import enrich_accounts, prepare_accounts
from billweave.operators.ingest import ingest_line_items
from billweave.operators.invoices import invoice_lines
from billweave.operators.rollup import dropped_key_rows, monthly_rollup

from rows import FILE_1, FILE_2, accounts, raw_rows

TYPES = ["Usage", "Fee", "Tax", "Credit", "Refund", "RIFee"]
# Made-up values; "NA" and "" are missing-value tokens.
INVOICES = ["100", "101", "", "NA", None]
PRODUCTS = ["Compute", "Storage", None]
AMOUNTS = [None, -10.0, -2.5, 0.0, 1.25, 10.0]

row_strategy = st.fixed_dictionaries(
    {
        "identity_line_item_id": st.sampled_from(["a", "b", "c"]),
        "bill_invoice_id": st.sampled_from(INVOICES),
        "line_item_usage_account_id": st.sampled_from(["42", "77"]),
        "line_item_line_item_type": st.sampled_from(TYPES),
        "product_product_name": st.sampled_from(PRODUCTS),
        "line_item_unblended_cost": st.sampled_from(AMOUNTS),
        "discount_spp_discount": st.sampled_from(AMOUNTS),
        "source_file": st.sampled_from([FILE_1, FILE_2]),
    }
)


def brute_force(rows):
    """Invoice totals per (invoice, account, product) computed row by row."""
    seen = set()
    kept = []
    for r in rows:
        key = tuple(sorted((k, str(v)) for k, v in r.items()))
        if key not in seen:
            seen.add(key)
            kept.append(r)
    by_type = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for r in kept:
        if r["bill_invoice_id"] in (None, "", "NA") or r["product_product_name"] is None:
            continue
        if r["line_item_usage_account_id"] != "42":
            continue
        k = (r["bill_invoice_id"], r["product_product_name"])
        cost = r["line_item_unblended_cost"]
        spp = r["discount_spp_discount"]
        by_type[k + (r["line_item_line_item_type"],)][0] += Decimal(str(cost)) if cost is not None else 0
        by_type[k + (r["line_item_line_item_type"],)][1] += Decimal(str(spp)) if spp is not None else 0
    lines = defaultdict(lambda: {"c": Decimal(0), "cr": Decimal(0), "t": Decimal(0), "spp": set()})
    for (inv, prod, typ), (cost, spp) in by_type.items():
        line = lines[(inv, prod)]
        if typ in ("Usage", "Fee"):
            line["c"] += cost
        elif typ == "Credit":
            line["cr"] += cost
        elif typ == "Tax":
            line["t"] += cost
        line["spp"].add(spp)
    out = {}
    for k, v in lines.items():
        spp = sum(v["spp"], Decimal(0))
        out[k] = (v["c"], spp, v["cr"], v["t"], v["c"] + spp + v["cr"] + v["t"])
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row_strategy, min_size=1, max_size=14))
def test_invoice_lines_match_brute_force(spark, generated):
    raw = raw_rows(spark, generated)
    items = ingest_line_items([raw]).repartition(3)
    rollup = monthly_rollup(items)
    dim = prepare_accounts(accounts(spark, [(42, "Research")]))
    enriched = enrich_accounts(rollup, dim)
    assert enriched.count() == rollup.count()
    lines = invoice_lines(enriched)
    got = {
        (r["bill_invoice_id"], r["product_product_name"]): tuple(
            r[m].normalize() for m in ["charges", "discount_spp", "credits", "tax", "total"]
        )
        for r in lines.collect()
    }
    expected = {k: tuple(x.normalize() for x in v) for k, v in brute_force(generated).items()}
    assert got == expected
    total = items.agg(F.coalesce(F.sum("line_item_unblended_cost"), F.lit(0))).first()[0]
    kept = rollup.agg(F.coalesce(F.sum("line_item_unblended_cost"), F.lit(0))).first()[0]
    lost = dropped_key_rows(items).agg(F.coalesce(F.sum("dropped_cost"), F.lit(0))).first()[0]
    assert kept + lost == total

"""The hand-worked invoice: every rule that changes invoice amounts, on rows built here."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from billweave.operators.accounts import AccountNameConflict, enrich_accounts, prepare_accounts
from billweave.operators.ingest import ingest_line_items
from billweave.operators.invoices import (
    collapse_pivot,
    invoice_lines,
    item_type_pivot,
    lines_from_collapsed,
    subtotals_by_item_type,
)
from billweave.operators.rollup import dropped_key_rows, monthly_rollup
from billweave.schema import InvoiceOptions

from rows import FILE_1, FILE_2, accounts, raw_rows


def hand_worked(spark):
    u = {"line_item_line_item_type": "Usage"}
    rows = [
        {"identity_line_item_id": "a", **u, "line_item_unblended_cost": 100.0, "discount_spp_discount": -5.0},
        # An exact repeat in the same file is removed.
        {"identity_line_item_id": "a", **u, "line_item_unblended_cost": 100.0, "discount_spp_discount": -5.0},
        # The same row in another file of the month is kept.
        {
            "identity_line_item_id": "a",
            **u,
            "line_item_unblended_cost": 100.0,
            "discount_spp_discount": -5.0,
            "source_file": FILE_2,
        },
        # Fee with an SPP subtotal equal to the Usage subtotal: counted once.
        {"identity_line_item_id": "b", "line_item_line_item_type": "Fee", "line_item_unblended_cost": 20.0,
         "discount_spp_discount": -10.0},
        {"identity_line_item_id": "c", "line_item_line_item_type": "Tax", "line_item_unblended_cost": 8.0},
        {"identity_line_item_id": "d", "line_item_line_item_type": "Credit", "line_item_unblended_cost": -15.0},
        # Refunds add nothing to the measures.
        {"identity_line_item_id": "e", "line_item_line_item_type": "Refund", "line_item_unblended_cost": -30.0},
        # An unlisted type adds its SPP discount but not its cost.
        {"identity_line_item_id": "f", "line_item_line_item_type": "Other", "product_product_name": "Storage",
         "line_item_unblended_cost": 50.0, "discount_spp_discount": -2.0},
        # An empty invoice id counts as missing: the row is dropped.
        {"identity_line_item_id": "g", **u, "bill_invoice_id": "", "line_item_unblended_cost": 7.0},
        # An account without a name never reaches an invoice.
        {"identity_line_item_id": "h", **u, "line_item_usage_account_id": "77", "line_item_unblended_cost": 9.0},
        # Null money sums to 0.
        {"identity_line_item_id": "i", **u, "product_product_name": "Network", "line_item_unblended_cost": None,
         "discount_spp_discount": None},
    ]
    for r in rows:
        r.setdefault("source_file", FILE_1)
    return raw_rows(spark, rows)


def lines_for(spark, options=InvoiceOptions()):
    items = ingest_line_items([hand_worked(spark)])
    dim = prepare_accounts(accounts(spark, [(42, "Research")]))
    return invoice_lines(enrich_accounts(monthly_rollup(items), dim), options)


def as_dict(lines):
    return {
        r["product_product_name"]: tuple(float(r[m]) for m in ["charges", "discount_spp", "credits", "tax", "total"])
        for r in lines.collect()
    }


def test_hand_worked_invoice(spark):
    lines = lines_for(spark)
    assert as_dict(lines) == {
        "Compute": (220.0, -10.0, -15.0, 8.0, 203.0),
        "Network": (0.0, 0.0, 0.0, 0.0, 0.0),
        "Storage": (0.0, -2.0, 0.0, 0.0, -2.0),
    }
    row = lines.first()
    assert row["usage_account_name"] == "Research"
    assert row["line_item_usage_account_id"] == "000000000042"
    assert dict(lines.dtypes)["total"] == "decimal(28,10)"


def test_plain_discount_rule(spark):
    got = as_dict(lines_for(spark, InvoiceOptions(discount="sum")))
    assert got["Compute"] == (220.0, -20.0, -15.0, 8.0, 193.0)


def test_second_name_stops_enrichment(spark):
    items = ingest_line_items([hand_worked(spark)])
    dim = prepare_accounts(accounts(spark, [(42, "Research"), (42, "Research Lab")]))
    with pytest.raises(AccountNameConflict):
        enrich_accounts(monthly_rollup(items), dim)


def test_pivot_chain_equals_invoice_lines(spark):
    items = ingest_line_items([hand_worked(spark)])
    dim = prepare_accounts(accounts(spark, [(42, "Research")]))
    enriched = enrich_accounts(monthly_rollup(items), dim)
    direct = invoice_lines(enriched)
    chain = lines_from_collapsed(collapse_pivot(item_type_pivot(subtotals_by_item_type(enriched))))
    assert sorted(direct.collect()) == sorted(chain.select(*direct.columns).collect())


def test_dropped_rows_account_for_lost_cost(spark):
    items = ingest_line_items([hand_worked(spark)])
    rolled = monthly_rollup(items).agg(F.sum("line_item_unblended_cost")).first()[0]
    dropped = dropped_key_rows(items).agg(F.sum("dropped_cost"), F.sum("dropped_rows")).first()
    total = items.agg(F.sum("line_item_unblended_cost")).first()[0]
    assert rolled + dropped[0] == total
    assert dropped[1] == 1
    assert dropped[0] == Decimal("7")


def test_enrichment_keeps_row_count(spark):
    items = ingest_line_items([hand_worked(spark)])
    rollup = monthly_rollup(items)
    dim = prepare_accounts(accounts(spark, [(42, "Research"), (900, "Payer"), (5, "Closed")]))
    enriched = enrich_accounts(rollup, dim)
    assert enriched.count() == rollup.count()
    unnamed = enriched.where(F.col("usage_account_name").isNull()).select("line_item_usage_account_id").distinct()
    assert [r[0] for r in unnamed.collect()] == ["000000000077"]


def test_large_dimension_joins_without_broadcast(spark, monkeypatch):
    from billweave.operators import accounts as accounts_module

    monkeypatch.setattr(accounts_module, "BROADCAST_MAX_ROWS", 0)
    items = ingest_line_items([hand_worked(spark)])
    dim = prepare_accounts(accounts(spark, [(42, "Research")]))
    enriched = accounts_module.enrich_accounts(monthly_rollup(items), dim)
    assert as_dict(invoice_lines(enriched)) == as_dict(lines_for(spark))

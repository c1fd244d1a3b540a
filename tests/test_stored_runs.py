"""Stored, incremental runs: skipping finished work, refreshing months, exporting and streaming."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from billweave.operators.accounts import enrich_accounts, prepare_accounts
from billweave.operators.ingest import ingest_line_items
from billweave.operators.invoices import invoice_lines
from billweave.operators.rollup import monthly_rollup
from billweave.plans import run
from billweave.plans.store import StageStore
from billweave.schema import InvoiceOptions
from billweave.session import new_work_dir
from billweave.streaming.ingest import LandingFolder, staged_line_items, start_line_item_stream

from rows import UTC, accounts, raw_rows

OCT1 = "year=2022/month=10/CUR-00001.snappy.parquet"
OCT2 = "year=2022/month=10/CUR-00002.snappy.parquet"
NOV1 = "year=2022/month=11/CUR-00001.snappy.parquet"
NOV_DATES = {
    "bill_billing_period_start_date": dt.datetime(2022, 11, 1, tzinfo=UTC),
    "bill_billing_period_end_date": dt.datetime(2022, 12, 1, tzinfo=UTC),
    "line_item_usage_start_date": dt.datetime(2022, 11, 3, tzinfo=UTC),
    "line_item_usage_end_date": dt.datetime(2022, 11, 4, tzinfo=UTC),
}


def base_raw(spark):
    return raw_rows(
        spark,
        [
            {"identity_line_item_id": "a", "source_file": OCT1, "line_item_unblended_cost": 10.0},
            {"identity_line_item_id": "b", "source_file": OCT1, "line_item_line_item_type": "Tax",
             "line_item_unblended_cost": 1.0},
            {"identity_line_item_id": "c", "source_file": NOV1, "line_item_unblended_cost": 20.0,
             "bill_invoice_id": "200", **NOV_DATES},
        ],
    )


def late_raw(spark):
    return raw_rows(spark, [{"identity_line_item_id": "late", "source_file": OCT2, "line_item_unblended_cost": 5.0}])


def account_list(spark):
    return accounts(spark, [(42, "Research"), (900, "Payer")])


def full_lines(layouts, account_rows):
    items = ingest_line_items(layouts)
    return invoice_lines(enrich_accounts(monthly_rollup(items), prepare_accounts(account_rows)))


def listing(root, stage):
    out = {}
    for p in glob.glob(os.path.join(root, stage, "**", "*.parquet"), recursive=True):
        out[p] = os.path.getmtime(p)
    return out


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_first_run_equals_invoice_lines_and_second_run_writes_nothing(spark):
    root = new_work_dir(spark, "test-store")
    store = StageStore(spark, root)
    raw = [base_raw(spark)]
    first = run.billing_run(store, raw, account_list(spark))
    expected = full_lines(raw, account_list(spark))
    first_rows = sorted(first.collect())
    assert first_rows == sorted(expected.select(*first.columns).collect())
    before = {s: listing(local(root), s) for s in ("line_items", "rollup", "enriched")}
    second = run.billing_run(store, raw, account_list(spark))
    after = {s: listing(local(root), s) for s in ("line_items", "rollup", "enriched")}
    assert before == after
    assert sorted(second.collect()) == first_rows
    manifest = store.staged_manifest()
    assert manifest.count() == 2


def test_late_file_waits_for_refresh(spark):
    root = new_work_dir(spark, "test-store")
    store = StageStore(spark, root)
    run.billing_run(store, [base_raw(spark)], account_list(spark))
    both = [base_raw(spark).unionByName(late_raw(spark))]
    skipped = run.billing_run(store, both, account_list(spark))
    # The late file is staged, but its month was already rolled up.
    assert store.staged_manifest().count() == 3
    oct_total = skipped.where(F.col("period") == "2022_10").agg(F.sum("total")).first()[0]
    assert float(oct_total) == 11.0
    refreshed = run.refresh_periods(store, both, account_list(spark), [("acme", "2022_10")])
    expected = full_lines(both, account_list(spark)).where(F.col("period") == "2022_10")
    assert sorted(refreshed.collect()) == sorted(expected.select(*refreshed.columns).collect())
    assert float(refreshed.agg(F.sum("total")).first()[0]) == 16.0
    # Other months are untouched.
    assert store.stage("invoices").where(F.col("period") == "2022_11").count() == 1


def test_refresh_of_a_month_without_rows_clears_it(spark):
    root = new_work_dir(spark, "test-store")
    store = StageStore(spark, root)
    run.billing_run(store, [base_raw(spark)], account_list(spark))
    only_oct = [base_raw(spark).where(F.col("source_file") != NOV1)]
    out = run.refresh_periods(store, only_oct, account_list(spark), [("acme", "2022_11")])
    assert out.count() == 0
    for stage in ("line_items", "rollup", "enriched", "invoices"):
        assert store.stage(stage).where(F.col("period") == "2022_11").count() == 0
    assert store.stage("invoices").where(F.col("period") == "2022_10").count() == 1


def test_export_writes_one_sorted_headed_table_per_month(spark):
    folder = new_work_dir(spark, "test-csv")
    extra = raw_rows(
        spark,
        [
            {"identity_line_item_id": "z", "source_file": OCT1, "line_item_usage_account_id": "7",
             "line_item_unblended_cost": 3.0},
        ],
    )
    lines = full_lines([base_raw(spark).unionByName(extra)], accounts(spark, [(42, "Research"), (7, "Alpha")]))
    run.export_invoice_csv(lines, folder)
    files = sorted(glob.glob(os.path.join(local(folder), "tenant=acme", "period=*", "*.csv")))
    assert len(files) == 2
    with open([f for f in files if "2022_10" in f][0], encoding="utf-8") as fh:
        text = fh.read().splitlines()
    assert text[0].startswith("bill_invoice_id,bill_payer_account_id,")
    assert "tenant" not in text[0]
    accounts_in_order = [line.split(",")[4] for line in text[1:]]
    assert accounts_in_order == ["000000000007", "000000000042"]


def land(raw, root):
    for r in raw.select("tenant", "source_file").distinct().collect():
        part = raw.where((F.col("tenant") == r[0]) & (F.col("source_file") == r[1]))
        table = part.drop("tenant", "source_file", "file_modified_at").toArrow()
        path = os.path.join(local(root), f"tenant={r[0]}", r[1])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(table, path)


def test_stream_equals_batch_ingest_and_ignores_a_file_seen_again(spark):
    work = new_work_dir(spark, "test-stream")
    raw = base_raw(spark).unionByName(late_raw(spark))
    land(raw, f"{work}/landing")
    schema = raw.drop("tenant", "source_file", "file_modified_at").schema
    folder = LandingFolder(root=f"{work}/landing", schema=schema, name="current")
    start_line_item_stream(spark, [folder], f"{work}/store", f"{work}/checkpoint").awaitTermination()
    streamed = staged_line_items(spark, f"{work}/store")
    batch = ingest_line_items([raw])
    assert sorted(streamed.collect()) == sorted(batch.collect())
    # The same file lands again in a second folder: nothing more is staged.
    land(late_raw(spark), f"{work}/again")
    again = LandingFolder(root=f"{work}/again", schema=schema, name="again")
    start_line_item_stream(spark, [again], f"{work}/store", f"{work}/checkpoint-again").awaitTermination()
    assert staged_line_items(spark, f"{work}/store").count() == batch.count()


def test_restarted_stream_takes_only_new_files(spark):
    work = new_work_dir(spark, "test-stream")
    schema = base_raw(spark).drop("tenant", "source_file", "file_modified_at").schema
    folder = LandingFolder(root=f"{work}/landing", schema=schema, name="current")
    land(base_raw(spark), f"{work}/landing")
    start_line_item_stream(spark, [folder], f"{work}/store", f"{work}/checkpoint").awaitTermination()
    first = staged_line_items(spark, f"{work}/store").count()
    # A new file lands; the stream restarts from its checkpoint.
    land(late_raw(spark), f"{work}/landing")
    start_line_item_stream(spark, [folder], f"{work}/store", f"{work}/checkpoint").awaitTermination()
    both = staged_line_items(spark, f"{work}/store")
    assert both.count() == first + 1
    assert StageStore(spark, f"{work}/store").staged_manifest().count() == 3


def test_exported_tables_read_back_exactly(spark, sf001):
    from billweave import jobs

    folder = new_work_dir(spark, "test-csv")
    lines = jobs.invoice_lines(spark, sf001)
    run.export_invoice_csv(lines, folder)
    back = run.read_invoice_csv(spark, folder)
    assert sorted(back.select(*lines.columns).collect()) == sorted(lines.collect())


def stop_after(monkeypatch, stage):
    """Make the next write of a stage the last thing a run does."""
    write = StageStore.write_partitions

    def stopping(self, rows, name, *args, **kwargs):
        write(self, rows, name, *args, **kwargs)
        if name == stage:
            raise KeyboardInterrupt

    monkeypatch.setattr(StageStore, "write_partitions", stopping)


@pytest.mark.parametrize("stage", ["line_items", "rollup", "enriched", "invoices"])
def test_a_refresh_that_stops_midway_loses_no_month(spark, monkeypatch, stage):
    store, raw = StageStore(spark, new_work_dir(spark, "test-store")), [base_raw(spark)]
    run.billing_run(store, raw, account_list(spark))
    with monkeypatch.context() as stopped:
        stop_after(stopped, stage)
        with pytest.raises(KeyboardInterrupt):
            run.refresh_periods(store, raw, account_list(spark), [("acme", "2022_10")])
    lines = run.billing_run(store, raw, account_list(spark))
    expected = full_lines(raw, account_list(spark))
    assert sorted(lines.collect()) == sorted(expected.select(*lines.columns).collect())


def test_a_refreshed_month_without_files_takes_its_first_file(spark):
    store, october = StageStore(spark, new_work_dir(spark, "test-store")), base_raw(spark).where(F.col("source_file") == OCT1)
    run.billing_run(store, [october], account_list(spark))
    assert run.refresh_periods(store, [october], account_list(spark), [("acme", "2022_11")]).count() == 0
    lines = run.billing_run(store, [base_raw(spark)], account_list(spark))
    expected = full_lines([base_raw(spark)], account_list(spark))
    assert sorted(lines.collect()) == sorted(expected.select(*lines.columns).collect())


def test_stages_without_rows_give_no_invoice_lines(spark):
    unnamed = accounts(spark, [(1, "Somebody else")])
    assert run.billing_run(StageStore(spark, new_work_dir(spark, "test-store")), [base_raw(spark)], unnamed).count() == 0
    keyless = base_raw(spark).withColumn("product_product_name", F.lit(None).cast("string"))
    lines = run.billing_run(StageStore(spark, new_work_dir(spark, "test-store")), [keyless], account_list(spark))
    assert lines.count() == 0


def test_tenants_that_look_like_numbers_keep_their_zeros(spark):
    raw = base_raw(spark).withColumn("tenant", F.lit("007"))
    lines = run.billing_run(StageStore(spark, new_work_dir(spark, "test-store")), [raw], account_list(spark))
    assert {r["tenant"] for r in lines.collect()} == {"007"}


def test_lines_that_no_longer_exist_leave_the_invoices(spark):
    store, raw = StageStore(spark, new_work_dir(spark, "test-store")), [base_raw(spark)]
    assert run.billing_run(store, raw, account_list(spark)).count() > 0
    store.clear_periods("enriched", [("acme", "2022_10"), ("acme", "2022_11")], store.schema("enriched"))
    assert run.billing_run(store, raw, account_list(spark)).count() == 0


def test_a_stopped_run_resumes_to_the_full_result(spark):
    from billweave.plans import incremental

    root = new_work_dir(spark, "test-store")
    store = StageStore(spark, root)
    raw = [base_raw(spark).unionByName(late_raw(spark))]
    # The run stopped after staging one of its three files.
    files = incremental.raw_files(raw)
    run.stage_files(store, raw, files.where(F.col("source_file") == OCT1), 1)
    plan = incremental.resume_plan(files, store.staged_manifest(), store.period_manifest())
    assert sorted(r["output_name"] for r in plan.where(F.col("stage") == "staged").collect()) == [
        "2022_10_CUR-00002.csv",
        "2022_11_CUR-00001.csv",
    ]
    resumed = run.billing_run(store, raw, account_list(spark))
    expected = full_lines(raw, account_list(spark))
    assert sorted(resumed.collect()) == sorted(expected.select(*resumed.columns).collect())
    assert store.staged_manifest().count() == 3


def test_a_stream_works_off_a_backlog_in_several_batches(spark):
    work = new_work_dir(spark, "test-stream")
    raw = base_raw(spark).unionByName(late_raw(spark))
    land(raw, f"{work}/landing")
    schema = raw.drop("tenant", "source_file", "file_modified_at").schema
    folder = LandingFolder(root=f"{work}/landing", schema=schema, name="current")
    start_line_item_stream(
        spark, [folder], f"{work}/store", f"{work}/checkpoint", max_files_per_trigger=1
    ).awaitTermination()
    assert sorted(staged_line_items(spark, f"{work}/store").collect()) == sorted(ingest_line_items([raw]).collect())
    assert StageStore(spark, f"{work}/store").staged_manifest().select("run_id").distinct().count() == 3


def test_a_line_without_a_product_is_counted_or_kept(spark):
    raw = raw_rows(
        spark,
        [
            {"identity_line_item_id": "a", "line_item_unblended_cost": 2.0},
            {"identity_line_item_id": "b", "line_item_unblended_cost": 3.0, "product_product_name": "NA"},
        ],
    )
    names = accounts(spark, [(42, "Research")])
    dropping = StageStore(spark, new_work_dir(spark, "test-store"))
    lines = run.billing_run(dropping, [raw], names)
    assert [(r["product_product_name"], r["total"]) for r in lines.collect()] == [("Compute", 2)]
    assert [(r["dropped_rows"], r["dropped_cost"]) for r in dropping.stage("dropped_rows").collect()] == [(1, 3)]
    keeping = StageStore(spark, new_work_dir(spark, "test-store"))
    lines = run.billing_run(keeping, [raw], names, InvoiceOptions(null_keys="keep"))
    assert {(r["product_product_name"], r["total"]) for r in lines.collect()} == {("Compute", 2), (None, 3)}


def test_a_refresh_never_rewrites_records_of_other_months(spark, monkeypatch):
    store = StageStore(spark, new_work_dir(spark, "test-store"))
    raw = [base_raw(spark)]
    run.billing_run(store, raw, account_list(spark))
    root = local(store.root)
    before = {**listing(root, "manifests"), **{p: t for p, t in listing(root, "").items() if "period=2022_11" in p}}

    # Stopped right after the month's records were ended, before any data was replaced.
    with monkeypatch.context() as stopped:
        stopped.setattr(StageStore, "clear_periods", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            run.refresh_periods(store, raw, account_list(spark), [("acme", "2022_10")])
    after = listing(root, "")
    assert all(after[path] == written for path, written in before.items())
    assert {r["source_file"] for r in store.staged_manifest().collect()} == {NOV1}
    assert {r["period"] for r in store.period_manifest().collect()} == {"2022_11"}

    lines = run.billing_run(store, raw, account_list(spark))
    expected = full_lines(raw, account_list(spark))
    assert sorted(lines.collect()) == sorted(expected.select(*lines.columns).collect())
    assert store.staged_manifest().count() == 2 and store.period_manifest().count() == 4


def test_named_months_are_read_from_their_folders_only(spark):
    store = StageStore(spark, new_work_dir(spark, "test-months"))
    other = raw_rows(spark, [{"identity_line_item_id": "o", "tenant": "o'hara", "source_file": OCT1}])
    store.write_partitions(ingest_line_items([base_raw(spark), other]), "line_items", run.STAGE_KEYS["line_items"])

    def ids(periods):
        return sorted(r["identity_line_item_id"] for r in store.stage_periods("line_items", periods).collect())

    assert ids([("acme", "2022_10"), ("acme", "2022_10")]) == ["a", "b"]
    assert ids([("acme", "2022_11"), ("o'hara", "2022_10"), ("o'hara", None)]) == ["c", "o"]
    # A month without files, one without a name and no month at all hold no rows.
    assert ids([("acme", "2022_12")]) == ids([("acme", None)]) == ids([]) == []

    months = store.stage_periods("line_items", [("acme", "2022_11"), ("o'hara", "2022_10")])
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(months._jdf.queryExecution(), "formatted")
    folders = next(line for line in plan.split("\n") if line.startswith("PartitionFilters"))
    assert "2022_11" in folders and "2022_10" in folders

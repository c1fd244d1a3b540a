"""Reading a folder tree of report files with two layouts in place."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from billweave.operators.ingest import ingest_line_items
from billweave.session import new_work_dir
from billweave.sources.tree import arrow_location, read_report_tree

from rows import legacy_rows, raw_rows


def write_tree(raw, root):
    for r in raw.select("tenant", "source_file").distinct().collect():
        part = raw.where((raw.tenant == r[0]) & (raw.source_file == r[1]))
        table = part.drop("tenant", "source_file", "file_modified_at").toArrow()
        path = os.path.join(root, f"tenant={r[0]}", r[1])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(table, path)


def test_tree_with_two_layouts_reads_like_the_tables(spark):
    root = new_work_dir(spark, "test-tree")
    local = root[len("file:"):] if root.startswith("file:") else root
    new = raw_rows(
        spark,
        [
            {"identity_line_item_id": "n1", "source_file": "year=2021/month=2/CUR-00001.snappy.parquet"},
            {"identity_line_item_id": "n1", "source_file": "year=2021/month=2/CUR-00001.snappy.parquet"},
            {"identity_line_item_id": "n2", "source_file": "year=2021/month=10/CUR-00001.snappy.parquet"},
        ],
    )
    old = legacy_rows(
        spark,
        [{"identity_line_item_id": "o1", "bill_payer_account_id": "7",
          "source_file": "year=2020/month=12/CUR-00001.snappy.parquet"}],
    )
    write_tree(new, local)
    write_tree(old, local)
    layouts = read_report_tree(spark, root)
    assert len(layouts) == 2
    from_tree = ingest_line_items(layouts)
    from_tables = ingest_line_items([new, old])
    assert sorted(from_tree.collect()) == sorted(from_tables.collect())
    files = {r["source_file"] for l in layouts for r in l.select("source_file").collect()}
    assert files == {
        "year=2021/month=2/CUR-00001.snappy.parquet",
        "year=2021/month=10/CUR-00001.snappy.parquet",
        "year=2020/month=12/CUR-00001.snappy.parquet",
    }


def test_tree_run_opens_only_new_files(spark):
    from pyspark.sql import functions as F

    from billweave.operators.accounts import enrich_accounts, prepare_accounts
    from billweave.operators.invoices import invoice_lines
    from billweave.operators.rollup import monthly_rollup
    from billweave.plans import run
    from billweave.plans.store import StageStore

    from rows import accounts

    root = new_work_dir(spark, "test-tree")
    local = root[len("file:"):] if root.startswith("file:") else root
    first = raw_rows(spark, [{"identity_line_item_id": "a", "line_item_unblended_cost": 2.0,
                              "source_file": "year=2022/month=10/CUR-00001.snappy.parquet"}])
    write_tree(first, local)
    store = StageStore(spark, new_work_dir(spark, "test-store"))
    names = accounts(spark, [(42, "Research")])
    run.billing_run_from_tree(store, root, names)
    assert store.staged_manifest().count() == 1
    second = raw_rows(spark, [{"identity_line_item_id": "b", "line_item_unblended_cost": 3.0,
                               "source_file": "year=2022/month=11/CUR-00001.snappy.parquet"}])
    write_tree(second, local)
    lines = run.billing_run_from_tree(store, root, names)
    assert store.staged_manifest().count() == 2
    expected = invoice_lines(enrich_accounts(monthly_rollup(ingest_line_items([first.unionByName(second)])),
                                             prepare_accounts(names)))
    assert sorted(lines.collect()) == sorted(expected.select(*lines.columns).collect())
    assert lines.where(F.col("period") == "2022_11").count() == 1


def test_a_folder_with_mixed_layouts_reads_every_file_once(spark):
    root = new_work_dir(spark, "test-tree")
    local = root[len("file:"):] if root.startswith("file:") else root
    month = "year=2021/month=2/CUR-0000{}.snappy.parquet"
    new = raw_rows(spark, [{"identity_line_item_id": f"n{i}", "source_file": month.format(i)} for i in (1, 2)])
    old = legacy_rows(spark, [{"identity_line_item_id": "o3", "source_file": month.format(3)}])
    write_tree(new, local)
    write_tree(old, local)
    from_tree = ingest_line_items(read_report_tree(spark, root))
    assert sorted(from_tree.collect()) == sorted(ingest_line_items([new, old]).collect())


def test_object_storage_paths_open_with_the_session_settings():
    # These credentials are made up for the test.
    settings = {"access_key": "test-key", "secret_key": "test-secret", "region": "eu-west-1"}
    fs, inner = arrow_location("s3a://reports/tenant=acme/year=2021/month=2/CUR-00001.snappy.parquet", settings)
    assert fs.type_name == "s3" and fs.region == "eu-west-1"
    assert inner == "reports/tenant=acme/year=2021/month=2/CUR-00001.snappy.parquet"

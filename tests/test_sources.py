"""Text tables, the account list, sorting and stacking."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billweave.operators.accounts import (
    AccountNameConflict,
    accounts_for_append,
    extract_accounts,
    prepare_accounts,
)
from billweave.operators.ingest import sort_rows, union_tables
from billweave.plans import run
from billweave.plans.store import StageStore, path_exists
from billweave.session import new_work_dir
from billweave.sources.tables import (
    ACCOUNT_LIST_SCHEMA,
    append_account_list,
    append_headed_csv,
    read_account_pairs,
    read_headed_csv,
    read_typed_csv,
    write_headed_csv,
)

from rows import accounts, raw_rows


def test_headed_csv_round_trip_keeps_leading_zeros(spark):
    path = new_work_dir(spark, "test-csv")
    # Made-up account rows, one name with a comma and an accent.
    rows = spark.createDataFrame([("000000000042", "Pesquisa, São Paulo"), ("000000000007", None)], "account_id string, name string")
    write_headed_csv(rows, path)
    back = read_headed_csv(spark, path, T.StructType.fromJson(rows.schema.jsonValue()))
    assert sorted(back.collect()) == sorted(rows.collect())
    typed = read_typed_csv(spark, path, {"account_id": T.LongType()})
    assert sorted(r["account_id"] for r in typed.collect()) == [7, 42]


def test_headed_csv_rejects_reordered_columns(spark):
    path = new_work_dir(spark, "test-csv")
    write_headed_csv(spark.createDataFrame([("x", "1")], "name string, account_id string"), path)
    schema = T.StructType([T.StructField("account_id", T.StringType()), T.StructField("name", T.StringType())])
    with pytest.raises(Exception):
        read_headed_csv(spark, path, schema).collect()


def test_appending_keeps_every_row(spark):
    path = new_work_dir(spark, "test-accounts")
    start = accounts(spark, [(42, "Research"), (42, "Research")])
    append_account_list(start, path)
    export = spark.createDataFrame(
        [("900", "Payer", "000000000042", "Research"), ("900", "Payer", None, "Orphan")],
        "payer_account_id string, payer_account_name string, linked_account_id string, linked_account_name string",
    )
    extracted = extract_accounts(export)
    assert extracted.count() == 2
    append_account_list(accounts_for_append(extracted), path)
    stored = spark.read.schema(ACCOUNT_LIST_SCHEMA).parquet(path)
    assert stored.count() == 4
    assert stored.where(F.col("account_id") == 42).count() == 3


def test_extracted_id_with_letters_fails(spark):
    bad = spark.createDataFrame([("12a", "x")], "account_id string, name string")
    with pytest.raises(Exception):
        accounts_for_append(bad).collect()


def test_null_account_id_fails(spark):
    with pytest.raises(Exception):
        prepare_accounts(accounts(spark, [(None, "Nobody")])).collect()


def test_empty_name_becomes_null_and_ids_are_padded_before_dedup(spark):
    dim = prepare_accounts(accounts(spark, [(42, ""), (42, None), (1234567890123, "Big")]))
    assert sorted(tuple(r) for r in dim.collect()) == [("000000000042", None), ("1234567890123", "Big")]


def test_run_stops_before_writing_when_an_id_has_two_names(spark):
    root = new_work_dir(spark, "test-store")
    store = StageStore(spark, root)
    with pytest.raises(AccountNameConflict):
        run.billing_run(store, [raw_rows(spark, [{}])], accounts(spark, [(42, "A"), (42, "B")]))
    assert not path_exists(spark, store.path("line_items"))


def test_sort_puts_nulls_last_and_union_aligns_names(spark):
    df = spark.createDataFrame([(None,), (2,), (1,)], "k int")
    assert [r[0] for r in sort_rows(df, ["k"]).collect()] == [1, 2, None]
    a = spark.createDataFrame([(1, "x")], "a int, b string")
    b = spark.createDataFrame([("y",)], "b string")
    assert sorted(union_tables([a, b]).collect(), key=str) == sorted([(1, "x"), (None, "y")], key=str)


def test_appending_text_rows(spark):
    path = new_work_dir(spark, "test-csv")
    rows = spark.createDataFrame([("1", "a")], "account_id string, name string")
    append_headed_csv(rows, path)
    append_headed_csv(rows, path)
    assert spark.read.option("header", True).csv(path).count() == 2


def test_rename_and_incomplete_rows(spark):
    from billweave.operators.ingest import drop_incomplete_rows, select_rename

    df = spark.createDataFrame([(1, "a", None), (2, None, "x"), (3, "c", "y")], "id int, name string, extra string")
    renamed = select_rename(df, {"id": "account_id", "name": "account_name"})
    assert renamed.columns == ["account_id", "account_name"]
    assert drop_incomplete_rows(df).count() == 1
    assert drop_incomplete_rows(df, ["name"]).count() == 2


def test_scan_of_one_file(spark):
    from billweave.sources.reports import scan_period

    raw = raw_rows(
        spark,
        [
            {"identity_line_item_id": "a", "source_file": "year=2022/month=10/CUR-00001.snappy.parquet"},
            {"identity_line_item_id": "b", "source_file": "year=2022/month=10/CUR-00002.snappy.parquet"},
            {"identity_line_item_id": "c", "source_file": "year=2022/month=2/CUR-00001.snappy.parquet"},
        ],
    )
    one = scan_period([raw], "acme", "2022_10", "year=2022/month=10/CUR-00002.snappy.parquet")
    assert [r["identity_line_item_id"] for r in one.collect()] == ["b"]
    last = scan_period([raw], "acme", "last")
    assert sorted(r["identity_line_item_id"] for r in last.collect()) == ["a", "b"]
    first = scan_period([raw], "acme", "first")
    assert [r["identity_line_item_id"] for r in first.collect()] == ["c"]


def test_scan_of_a_month_whose_paths_lie_among_others(spark):
    from billweave.sources.reports import scan_period

    # Made-up paths: the last month is written in two ways, and in text order another month lies between them.
    paths = ["year=2022/month=09/CUR-00001.snappy.parquet", "year=2022/month=1/CUR-00001.snappy.parquet",
             "year=2022/month=9/CUR-00001.snappy.parquet", "year=2022/month=9/CUR-00001.snappy.parquet"]
    rows = [{"identity_line_item_id": str(i), "source_file": path} for i, path in enumerate(paths)]
    other = {"identity_line_item_id": "other", "tenant": "else", "source_file": "year=2023/month=1/CUR-00001.snappy.parquet"}
    raw = raw_rows(spark, [*rows, other])

    def ids(layouts, tenant, period):
        return sorted(r["identity_line_item_id"] for r in scan_period(layouts, tenant, period).collect())

    assert ids([raw], "acme", "last") == ids([raw], "acme", "2022_09") == ["0", "2", "3"]
    assert ids([raw, raw], "acme", "first") == ["1", "1"]
    assert ids([raw], "nobody", "last") == []

    # A path without a month comes before every month, and no row belongs to it.
    odd = raw_rows(spark, [*rows, {"identity_line_item_id": "odd", "source_file": "CUR-00001.snappy.parquet"},
                           {"identity_line_item_id": "none", "source_file": None}])
    assert ids([odd], "acme", "last") == ["0", "2", "3"]
    assert ids([odd], "acme", "first") == []


def test_text_tables_keep_surrounding_spaces(spark):
    path = new_work_dir(spark, "test-csv")
    # Made-up names with leading and trailing spaces.
    rows = spark.createDataFrame([("1", " Lead"), ("2", "Trail "), ("3", "")], "account_id string, name string")
    write_headed_csv(rows, path)
    back = read_headed_csv(spark, path, T.StructType.fromJson(rows.schema.jsonValue()))
    # Spaces survive; an empty value comes back missing, as after any text-table round trip.
    assert sorted(tuple(r) for r in back.collect()) == [("1", " Lead"), ("2", "Trail "), ("3", None)]


def test_staged_text_files_read_as_line_items(spark):
    import os

    from billweave.operators.ingest import ingest_line_items
    from billweave.sources.tables import read_staged_csv

    folder = new_work_dir(spark, "test-staged")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    items = ingest_line_items([raw_rows(spark, [{"identity_line_item_id": "a", "line_item_unblended_cost": 1.5}])])
    os.makedirs(local, exist_ok=True)
    pdf = items.drop("tenant", "source_file", "period").toPandas()
    pdf.to_csv(os.path.join(local, "2022_10_CUR-00001.csv"), index=False, date_format="%Y-%m-%d %H:%M:%S")
    back = read_staged_csv(spark, folder, "acme")
    row = back.first()
    assert (row["period"], row["source_file"]) == ("2022_10", "2022_10_CUR-00001.csv")
    assert row["line_item_usage_account_id"] == "000000000042"
    assert float(row["line_item_unblended_cost"]) == 1.5
    assert back.columns[3:] == items.columns[3:]


def test_a_file_pattern_matches_whole_paths_only(spark):
    from rows import raw_rows
    from billweave.sources.reports import files_by_pattern

    raw = raw_rows(spark, [{"source_file": "old/year=2022/month=10/CUR-00001.snappy.parquet"}])
    assert files_by_pattern([raw], r"year=(\d{4})/month=(\d{1,2})/.*").count() == 0
    assert files_by_pattern([raw], r".*year=(\d{4})/month=(\d{1,2})/.*").count() == 1


def test_names_and_ids_are_checked_even_when_only_counted(spark):
    from billweave.plans.incremental import month_file_names

    names = spark.createDataFrame([("orion", "2022_10_CUR-00001.CSV")], "tenant string, output_name string")
    with pytest.raises(Exception, match="does not fit"):
        month_file_names(names).count()
    with pytest.raises(Exception, match="not all digits"):
        accounts_for_append(spark.createDataFrame([("12x", "A")], "account_id string, name string")).count()


def test_stored_account_pairs_keep_empty_and_missing_apart(spark):
    # These names are made up for the test.
    pairs = [("0042", 'Lab "A", east'), ("7", ""), ("8", None), (None, "two\nlines"), (None, None), ("", " x ")]
    path = new_work_dir(spark, "test-accounts")
    write_headed_csv(spark.createDataFrame(pairs, "account_id string, name string"), path)
    assert {tuple(r) for r in read_account_pairs(spark, path).collect()} == set(pairs)

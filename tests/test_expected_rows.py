"""Expected rows, worked out by hand, of the catalog, state, report, grant and log operators.

The tables are small and made up: a shop with an orders table (key, cursor, a dropped column), a table
that never arrived, a view and a deleted table, and a target that lacks a column and holds a wrong type.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from helpers import rows_of
from tablesync.operators import access, catalog, conform, history, load, quality, state

UTC = dt.timezone.utc
DAY = dt.datetime(2024, 5, 1, tzinfo=UTC)
TIDS = "table_catalog string, table_schema string, table_name string"


@pytest.fixture(scope="module")
def world(spark):
    tables = [
        ("p", "Shop", "orders", "BASE TABLE", DAY, 3, 30, False, ""),
        ("p", "Shop", "orders", "BASE TABLE", DAY, 3, 30, False, ""),
        ("p", "Shop", "items", "BASE TABLE", DAY, None, 5, False, ""),
        ("p", "Shop", "v_orders", "VIEW", DAY, None, None, False, "CREATE VIEW"),
        ("p", "old", "gone", "BASE TABLE", DAY, 9, 9, True, ""),
    ]
    columns = [
        ("orders", "id", 1, "NO", "INT64"), ("orders", "id", 1, "NO", "INT64"), ("orders", "lines", 3, "YES", "ARRAY<STRING>"),
        ("orders", "changed", 2, "YES", "TIMESTAMP"), ("items", "sku", 1, "YES", "STRING"),
    ]
    keys = [("orders", "pk", "PRIMARY KEY", "id", 1), ("items", "pk", "PRIMARY KEY", "dropped", 1), ("items", "fk", "FOREIGN KEY", "sku", 1)]
    target_tables = [("T", "SHOP", "ORDERS", "BASE TABLE", 2, 20, DAY, DAY), ("T", "OTHER", "X", "BASE TABLE", 1, 1, DAY, DAY)]
    target_columns = [("T", "SHOP", "ORDERS", "ID", 1, "NO", "TEXT", None, None), ("T", "SHOP", "ORDERS", "CHANGED", 2, "YES", "TIMESTAMP_LTZ", None, None)]
    log = [
        ("d", "Shop", "orders", "INITIAL", "f0", "3", "", "3", "2024-05-02 01:00:00"),
        ("d", "Shop", "orders", "INCREMENTAL", "f1,", "2", "1", "1", "2024-06-02 01:00:00"),
        ("d", "Shop", "items", "INCREMENTAL", "f2,", "None", "None", "None", "2024-06-02 01:00:00"),
    ]
    make = spark.createDataFrame
    return {
        "tables": make(tables, f"{TIDS}, table_type string, creation_time timestamp, total_rows bigint, total_logical_bytes bigint, deleted boolean, ddl string"),
        "columns": make([("p", "Shop", t, c, i, n, k, "NO", None) for t, c, i, n, k in columns],
                        f"{TIDS}, column_name string, ordinal_position int, is_nullable string, data_type string, is_partitioning_column string, clustering_ordinal_position bigint"),
        "keys": make([("p", "Shop", *k) for k in keys], f"{TIDS}, constraint_name string, constraint_type string, column_name string, ordinal_position int"),
        "target_tables": make(target_tables, f"{TIDS}, table_type string, row_count bigint, bytes bigint, created timestamp, last_altered timestamp"),
        "target_columns": make(target_columns, f"{TIDS}, column_name string, ordinal_position int, is_nullable string, data_type string, numeric_precision int, numeric_scale int"),
        "log": make(log, "database_name string, schema_name string, table_name string, load_type string, file_name string, no_of_rows string, no_of_updates string, no_of_insert string, loaded_at string"),
    }


def check(frame, *rows):
    assert rows_of(frame.collect()) == rows_of(rows)


ORDERS, ITEMS = ("p", "Shop", "orders"), ("p", "Shop", "items")


def test_selection_of_tables_and_schemas(spark, world):
    def chosen(*selection):
        return catalog.select_tables(world["tables"], spark.createDataFrame(selection, "table_schema string, table_name string"))

    check(chosen(("Shop", None), ("Shop", "orders")), (*ORDERS, "BASE TABLE", 3), (*ITEMS, "BASE TABLE", None))
    check(chosen(("Shop", "orders"), ("Shop", "v_orders"), ("old", None), ("shop", "items")), (*ORDERS, "BASE TABLE", 3))


def test_keys_cursors_and_classes(world):
    columns, keys = world["columns"], world["keys"]
    check(catalog.pick_cursor(columns), (*ORDERS, "changed"))
    check(catalog.discover_keys(world["tables"], columns, keys), (*ORDERS, "changed", ["id"]), (*ITEMS, None, None), ("p", "old", "gone", None, None))
    check(catalog.classify_tables(columns, keys), (*ORDERS, True, True, True, "parquet", True), (*ITEMS, False, False, False, "parquet", False))


def test_manifest_and_column_lists(spark, world):
    epoch = dt.datetime(1970, 1, 1)
    manifest = catalog.build_manifest(world["tables"], world["columns"], world["keys"])
    check(manifest, (*ORDERS, "id,changed,lines", "parquet", False, epoch, "changed", ["id"], True),
          (*ITEMS, "sku", "parquet", False, epoch, None, None, False))
    check(catalog.column_list(world["columns"], "c."), (*ORDERS, "c.id,c.changed,c.lines"), (*ITEMS, "c.sku"))
    check(catalog.audit_tables(world["tables"], world["columns"]), (*ORDERS, 3, "id,changed,lines"), (*ITEMS, None, "sku"))
    frozen = spark.createDataFrame([(*ORDERS, "id,old", "old")], f"{TIDS}, table_columns string, ts_column string")
    check(catalog.expand_column_list(frozen), (*ORDERS, 1, "id", False), (*ORDERS, 2, "old", True))
    check(catalog.schema_drift(frozen, world["columns"]), (*ORDERS, "changed", "added"), (*ORDERS, "lines", "added"), (*ORDERS, "old", "dropped"))


def test_listings(world):
    check(catalog.distinct_objects(world["tables"], "old"), ("schema", "Shop", None), ("schema", "old", None), ("table", "old", "gone"))
    both = catalog.source_and_target_listing(world["tables"].where("table_name = 'gone'"), world["target_tables"].where("table_name = 'X'"))
    check(both, ("source", "old", "gone", "BASE TABLE", 9, DAY, 9), ("target", "OTHER", "X", "BASE TABLE", 1, DAY, 1))


def test_history_views(world):
    log = world["log"]
    names = [r["file_name"] for r in history.incremental_history(log, "SHOP").collect()]
    assert sorted(names) == ["f1,", "f2,"]
    assert [r["file_name"] for r in history.incremental_history(log, "SHOP", "Orders").collect()] == ["f1,"]
    june = dt.date(2024, 6, 1)
    check(history.incremental_volume_by_table(log), ("Shop", "orders", june, 1, 1, 1), ("Shop", "items", june, 1, 0, 0))


def test_load_log(spark):
    rows = [
        ("S", "T", "f1", DAY, "LOAD_FAILED", 0, 5, "bad", 1, 5), ("S", "T", "f1", DAY, "LOADED", 5, 5, None, None, 0),
        ("S", "T", "f2", DAY, "PARTIALLY_LOADED", 3, 4, "bad", 2, 1), ("S", "U", "f3", DAY, "LOADED", 1, 1, None, None, 0),
    ]
    log = spark.createDataFrame(rows, "schema_name string, table_name string, file_name string, last_load_time timestamp, status string, "
                                      "row_count bigint, row_parsed bigint, first_error_message string, first_error_line_number bigint, error_count bigint")
    check(history.initial_load_files(log, "s", "u"), ("f3", DAY, "LOADED", 1, 1))
    check(history.load_error_summary(log), ("S", "T", 2, 3, 1, 1, 6, False), ("S", "U", 1, 1, 0, 0, 0, True))


def test_values_that_fail_conversion_are_counted(spark):
    staged = spark.createDataFrame(
        [("f1", "1", "2024-01-01"), ("f1", "one", "2024-01-02"), ("f1", None, "never"), ("f2", "3", None)], "file_name string, n string, d string"
    )
    wanted = T.StructType.fromDDL("n bigint, d date, absent string")
    check(load.load_metrics(staged, wanted), ("f1", 3, 1, 2), ("f2", 1, 1, 0))


CONTROL = f"{TIDS}, table_columns string, export_type string, copy_done string, last_export_date timestamp_ntz, ts_column string, key_column string, incremental string"


def test_sync_state(spark):
    noon, later = dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 2)
    done = (*ORDERS, "id", "parquet", "Y", noon, "at", "id", "True")
    waiting = (*ITEMS, "sku", "parquet", "N", dt.datetime(1970, 1, 1), "", "", "false")
    control = spark.createDataFrame([done, done, waiting], CONTROL)
    check(state.lookup_state(control, "SHOP", "Items"), waiting)
    check(state.pending_tables(control), (*ORDERS, "at", "id", noon, "incremental"), (*ITEMS, "", "", dt.datetime(1970, 1, 1), "initial"))
    maxima = spark.createDataFrame([("shop", "ITEMS", later), ("shop", "ORDERS", dt.datetime(2023, 1, 1))], "table_schema string, table_name string, max_cursor timestamp_ntz")
    check(state.advance_watermark(control, maxima), done, (*waiting[:5], "Y", later, *waiting[7:]))
    rows = spark.createDataFrame([(1, noon), (2, later), (3, None)], "id bigint, at timestamp_ntz")
    check(state.delta_from_state(rows, control, "shop", "orders", "at"), (2, later))
    check(state.delta_from_state(rows, control, "shop", "unknown", "at"))
    check(state.count_delta(rows, "at", noon), (1,))
    check(state.high_watermark(rows, "at"), (later,))


def test_conforming_rows(spark):
    rows = spark.createDataFrame([(" NULL", "NULL", "null", "7", DAY)], "a string, b string, c string, n string, at timestamp")
    check(conform.null_tokens(rows), (" NULL", None, None, "7", DAY))
    wanted = conform.conform_columns(rows, ["N", "at", "missing"], "at", T.StructType.fromDDL("n bigint, missing date"))
    assert wanted.dtypes == [("N", "bigint"), ("at", "timestamp_ntz"), ("missing", "date")]
    check(wanted, (7, dt.datetime(2024, 5, 1), None))


def test_grants(spark):
    grants = spark.createDataFrame([("USAGE", "FILE_FORMAT", "f", "R"), ("SELECT", "TABLE", "t", "R"), ("OWNERSHIP", "TABLE", "t", "Q")],
                                   "privilege string, granted_on string, name string, grantee string")
    check(access.missing_permissions(grants, ["USAGE", "SELECT", "INSERT"]), ("R", "INSERT"), ("Q", "INSERT, SELECT, USAGE"))
    check(access.check_grants(spark, grants, [("USAGE", "FILE FORMAT", "f", "R"), ("USAGE", "TABLE", "t", "R")]),
          ("USAGE", "FILE FORMAT", "f", "R", True), ("USAGE", "TABLE", "t", "R", False))


def test_estimated_keys_are_near_the_count(spark):
    staged = spark.range(40_000).selectExpr("id % 10000 AS k", "id % 2 AS batch_id")
    got = [tuple(r) for r in quality.approx_changed_keys(staged, "k").collect()]
    assert sorted(r[0] for r in got) == [0, 1] and all(abs(r[1] - 5000) < 500 for r in got)

"""Migrations that stop half-way, are refreshed, or log the same load twice, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from helpers import rows_of
from tablesync.plans.migrate import migrate
from tablesync.plans.sync import state_row, sync_table
from tablesync.sources.buckets import read_target
from tablesync.sources.store import SyncStore, content_key

TIME = dt.timezone.utc


def ts(day):
    return dt.datetime(2024, 1, day, tzinfo=TIME)


@pytest.fixture()
def source(spark):
    """A catalog of three made-up tables in a schema of its own, and their rows."""
    schema = f"shop_{uuid.uuid4().hex[:8]}"
    names = ["a", "b", "c"]
    tables = spark.createDataFrame(
        [("p", schema, t, "BASE TABLE", ts(1), 2, 10, False, "") for t in names],
        "table_catalog string, table_schema string, table_name string, table_type string, creation_time timestamp, "
        "total_rows bigint, total_logical_bytes bigint, deleted boolean, ddl string",
    )
    columns = spark.createDataFrame(
        [("p", schema, t, c, i, "YES", k, "NO", None) for t in names for i, (c, k) in enumerate([("id", "INT64"), ("at", "TIMESTAMP")], 1)],
        "table_catalog string, table_schema string, table_name string, column_name string, ordinal_position int, "
        "is_nullable string, data_type string, is_partitioning_column string, clustering_ordinal_position bigint",
    )
    keys = spark.createDataFrame(
        [("p", schema, t, "pk", "PRIMARY KEY", "id", 1) for t in names],
        "table_catalog string, table_schema string, table_name string, constraint_name string, constraint_type string, "
        "column_name string, ordinal_position int",
    )
    rows = {t: spark.createDataFrame([(i, ts(2)), (i + 10, ts(3))], "id bigint, at timestamp") for i, t in enumerate(names)}
    selection = spark.createDataFrame([(schema, None)], "table_schema string, table_name string")
    return schema, rows, (tables, columns, keys, selection)


def test_a_rerun_copies_only_what_is_missing(spark, scratch_dir, source):
    schema, rows, catalog = source
    store, asked = SyncStore(f"{scratch_dir}/store"), []

    def broken(_, table):
        return rows[table] if table != "c" else rows[table].selectExpr("id", "CAST(raise_error('unreadable') AS timestamp) AS at")

    with pytest.raises(Exception, match="unreadable"):
        migrate(spark, store, *catalog, broken)
    assert {r["table_name"]: r["copy_done"] for r in store.state(spark).collect()} == {"a": True, "b": True, "c": False}
    loaded = {r["table_name"]: r["target_path"] for r in store.state(spark).collect()}

    def sources(_, table):
        asked.append(table)
        return rows[table]

    state = migrate(spark, store, *catalog, sources).collect()
    assert asked == ["c"] and all(r["copy_done"] for r in state)
    assert all(r["target_path"] == loaded[r["table_name"]] for r in state if r["table_name"] != "c")
    assert {r["last_export_date"] for r in state} == {dt.datetime(2024, 1, 3)}
    assert sorted({r["table_name"] for r in store.history(spark).collect()}) == ["a", "b", "c"]
    for table, frame in rows.items():
        assert rows_of(spark.table(f"{schema}.{table}").collect()) == rows_of(frame.collect())


def test_a_refresh_keeps_the_history(spark, scratch_dir, source):
    schema, rows, catalog = source
    store = SyncStore(f"{scratch_dir}/store")
    migrate(spark, store, *catalog, lambda _, t: rows[t] if t == "a" else None)
    sync_table(spark, store, spark.createDataFrame([(5, ts(4))], "id bigint, at timestamp"), schema, "a")
    migrate(spark, store, *catalog, lambda _, t: rows[t] if t == "a" else None, refresh=True)
    sync_table(spark, store, spark.createDataFrame([(6, ts(5))], "id bigint, at timestamp"), schema, "a")
    history = store.history(spark).select("load_type", "batch_id").distinct().collect()
    assert rows_of(history) == rows_of([("INITIAL", 0), ("INCREMENTAL", 1), ("INITIAL", 2), ("INCREMENTAL", 3)])
    assert state_row(store, spark, schema, "a")["batch_id"] == 3


def test_a_published_table_follows_its_syncs(spark, scratch_dir, source):
    schema, rows, catalog = source
    store, other = SyncStore(f"{scratch_dir}/store"), SyncStore(f"{scratch_dir}/other")
    migrate(spark, store, *catalog, lambda _, t: rows[t] if t == "a" else None)

    def published():
        return rows_of(spark.table(f"{schema}.a").collect())

    def current():
        return rows_of(read_target(spark, state_row(store, spark, schema, "a")).collect())

    for day, ids in ((4, (5, 0)), (5, (6, None)), (6, (7,))):
        sync_table(spark, store, spark.createDataFrame([(i, ts(day)) for i in ids], "id bigint, at timestamp"), schema, "a")
        assert published() == current() and len(current()) == {4: 3, 5: 5, 6: 6}[day]
    before = published()
    broken = spark.createDataFrame([(8, ts(9))], "id bigint, at timestamp").selectExpr("CAST(raise_error('lost') AS bigint) AS id", "at")
    with pytest.raises(Exception, match="lost"):
        sync_table(spark, store, broken, schema, "a")
    assert published() == before
    other.write_state(store.state(spark), 0)
    sync_table(spark, other, spark.createDataFrame([(9, ts(10))], "id bigint, at timestamp"), schema, "a")
    assert published() == before  # the name belongs to the first store


def test_a_failed_refresh_leaves_tables_in_use(spark, scratch_dir, source):
    schema, rows, catalog = source
    store = SyncStore(f"{scratch_dir}/store")
    migrate(spark, store, *catalog, lambda _, t: rows[t])
    before = {r["table_name"]: r for r in store.state(spark).collect()}

    def broken(_, table):
        return rows[table] if table == "a" else rows[table].selectExpr("id", "CAST(raise_error('unreadable') AS timestamp) AS at")

    with pytest.raises(Exception, match="unreadable"):
        migrate(spark, store, *catalog, broken, refresh=True)
    after = {r["table_name"]: r for r in store.state(spark).collect()}
    assert after["a"]["target_path"] != before["a"]["target_path"]
    assert after["b"] == before["b"] and after["c"] == before["c"]
    change = spark.createDataFrame([(50, ts(9))], "id bigint, at timestamp")
    assert sync_table(spark, store, change, schema, "b").rows_inserted == 1


def test_load_logs_stay_apart_and_a_retry_adds_nothing(spark, scratch_dir):
    store = SyncStore(f"{scratch_dir}/store")
    fields = "table_schema string, table_name string, file_name string, rows_total bigint"
    rest = ["table_catalog", "load_type", "rows_updated", "rows_inserted", "errors_seen", "loaded_at", "status", "batch_id"]
    logs = [
        spark.createDataFrame(rows, fields).selectExpr("*", *[f"NULL AS {c}" for c in rest])
        for rows in ([("s", "t", "f1", 1), ("s", "t", "f2", 2)], [("s", "t", "f3", 3)])
    ]
    for log in [*logs, logs[0].orderBy("file_name", ascending=False)]:
        store.append_history(log, content_key("log", log))
    assert sorted(r["file_name"] for r in store.history(spark).collect()) == ["f1", "f2", "f3"]


def test_an_unreadable_store_is_an_error(spark, scratch_dir):
    store = SyncStore(f"{scratch_dir}/store")
    assert store.state(spark).count() == 0
    with pytest.raises(Exception):
        SyncStore("nosuchscheme://x").state(spark).count()

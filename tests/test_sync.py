"""Incremental sync cycles, batch replay and the stream, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

import pytest

from helpers import rows_of
from tablesync.operators.merge import merge_changes
from tablesync.plans import sync
from tablesync.plans.sync import replay_batches, seed_state, state_row, sync_pending, sync_placeable, sync_table
from tablesync.sources.buckets import merge_into_buckets, read_target
from tablesync.sources.store import STATE_SCHEMA, SyncStore, state_from_control
from tablesync.sources.target import write_version
from tablesync.streaming import stream_sync
from tablesync.streaming.stream_sync import stream_target, sync_stream

ROWS = "id bigint, v string, ts timestamp, batch_id bigint, file_name string"
STATE = (
    "table_catalog string, table_schema string, table_name string, table_columns string, export_type string, "
    "copy_done string, last_export_date timestamp_ntz, ts_column string, key_column string, incremental string"
)


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def setup(spark, root, watermark_day=10):
    base = spark.createDataFrame(
        [(1, "a", ts(5)), (2, "b", ts(6)), (2, "b", ts(6)), (None, "n", ts(1))], "id bigint, v string, ts timestamp"
    )
    base_path = f"{root}/base"
    base.write.parquet(base_path)
    control = spark.createDataFrame(
        [("c", "S", "T", "id,v,ts", "parquet", "Y", dt.datetime(2024, 1, watermark_day), "ts", "id", "TRUE")], STATE
    )
    store = SyncStore(f"{root}/store")
    seed_state(spark, store, state_from_control(control), {("s", "t"): base_path})
    return store


def changes(spark):
    # Made-up staged changes across three batches: updates, inserts, a late row, a NULL key and a tie.
    return spark.createDataFrame(
        [
            (1, "a1", ts(11), 1, "f1"),
            (3, "c", ts(12), 1, "f1"),
            (1, "a2", ts(13), 2, "f2"),
            (2, "late", ts(9), 2, "f2"),
            (None, "nk", ts(14), 2, "f2"),
            (3, "c2", ts(12), 3, "f3"),
            (4, "old", ts(11), 3, "f3"),
            (2, "b2", ts(20), 3, "f3"),
        ],
        ROWS,
    )


def test_sync_then_rerun_changes_nothing(spark, scratch_dir):
    store = setup(spark, scratch_dir)
    staged = changes(spark)
    first = sync_table(spark, store, staged, "S", "T")
    assert (first.rows_inserted, first.rows_updated) == (3, 3)
    got = spark.read.parquet(*first.target_parts)
    assert rows_of(got.collect()) == rows_of(
        [
            (1, "a2", ts(13)), (2, "b2", ts(20)), (2, "b2", ts(20)), (None, "n", ts(1)),
            (3, "c2", ts(12)), (4, "old", ts(11)), (None, "nk", ts(14)),
        ]
    )
    second = sync_table(spark, store, staged, "S", "T")
    assert second.batch_id is None and second.target_parts == first.target_parts
    history = store.history(spark).collect()
    assert len(history) == 1 and history[0]["rows_total"] == 6
    assert state_row(store, spark, "s", "t")["last_export_date"] == dt.datetime(2024, 1, 20)


def sequential_replay(spark, root, staged):
    """Brute force: one sync per batch, in order, through the same store."""
    store = setup(spark, root)
    path = None
    for b in sorted(r[0] for r in staged.select("batch_id").distinct().collect()):
        res = sync_table(spark, store, staged.where(F.col("batch_id") == b), "S", "T")
        path = res.target_parts or path
    return spark.read.parquet(*path), store


def test_replay_equals_sequential_syncs(spark, scratch_dir):
    staged = changes(spark)
    expected, seq_store = sequential_replay(spark, f"{scratch_dir}/seq", staged)
    store = SyncStore(f"{scratch_dir}/replay/store")
    base = spark.read.parquet(f"{scratch_dir}/seq/base")
    got = replay_batches(spark, store, staged, base, "S", "T", dt.datetime(2024, 1, 10), ["id"], "ts")
    assert rows_of(got.collect()) == rows_of(expected.collect())
    counts = sorted((r["batch_id"], r["rows_inserted"], r["rows_updated"]) for r in store.history(spark).collect())
    seq = sorted((r["batch_id"], r["rows_inserted"], r["rows_updated"]) for r in seq_store.history(spark).collect())
    assert counts == seq


def test_replay_finds_the_newest_rows_once_for_all_joins(spark, scratch_dir, monkeypatch):
    kept = []

    def merge(target, delta, keys):
        kept.append((delta, delta.storageLevel.useMemory))
        return merge_changes(target, delta, keys)

    monkeypatch.setattr(sync, "merge_changes", merge)
    base = spark.createDataFrame([(1, "a", ts(5))], "id bigint, v string, ts timestamp")
    replay_batches(spark, SyncStore(scratch_dir), changes(spark), base, "S", "T", dt.datetime(2024, 1, 10), ["id"], "ts")
    ((delta, was_kept),) = kept
    assert was_kept and not delta.storageLevel.useMemory


def test_replay_reads_the_target_twice_for_its_merge(spark, scratch_dir, monkeypatch):
    plans = []

    def write(rows, root, version):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return write_version(rows, root, version)

    monkeypatch.setattr(sync, "write_version", write)
    store = setup(spark, scratch_dir)
    base = spark.read.parquet(f"{scratch_dir}/base")
    replay_batches(spark, store, changes(spark), base, "S", "T", dt.datetime(2024, 1, 10), ["id"], "ts")
    # Once for the rows that are joined, and once for all others, with or without a key.
    assert [re.sub(r"InMemoryRelation.*", "", plan).count("Relation [") for plan in plans] == [2]


def test_replay_counts_keyless_repeated_and_late_rows_like_syncs(spark, scratch_dir):
    # Made-up changes: rows without a key in several batches, one of them twice, and a batch that is late as a whole.
    odd = [
        (None, "n1", ts(11), 1, "f1"), (None, "n1", ts(11), 1, "f1"), (2, "b1", ts(12), 1, "f1"), (7, None, ts(12), 1, "f1"),
        (None, None, ts(13), 2, "f2"), (7, "g2", ts(13), 2, "f2"), (7, "g2", ts(13), 2, "f2"), (2, "b2", ts(14), 2, "f2"),
        (8, "late", ts(12), 3, "f3"), (9, "no time", None, 3, "f3"), (7, "g4", ts(15), 4, "f4"), (None, "n4", ts(15), 4, "f4"),
    ]
    staged = spark.createDataFrame(odd, ROWS)
    expected, seq_store = sequential_replay(spark, f"{scratch_dir}/seq", staged)
    store = SyncStore(f"{scratch_dir}/replay/store")
    base = spark.read.parquet(f"{scratch_dir}/seq/base")
    got = replay_batches(spark, store, staged, base, "S", "T", dt.datetime(2024, 1, 10), ["id"], "ts")
    assert rows_of(got.collect()) == rows_of(expected.collect())
    counts, seq = (
        sorted((r["batch_id"], r["rows_inserted"], r["rows_updated"]) for r in s.history(spark).collect()) for s in (store, seq_store)
    )
    assert counts == seq == [(1, 3, 2), (2, 1, 3), (3, 1, 1)]


def stage_batches(staged, path):
    for b in (1, 2, 3):
        staged.where(F.col("batch_id") == b).write.parquet(f"{path}/batch={b}")


def test_stream_matches_batch_sync_after_failure_and_restart(spark, scratch_dir):
    staged = changes(spark)
    batch_store = setup(spark, f"{scratch_dir}/batch")
    expected = spark.read.parquet(*sync_table(spark, batch_store, staged, "S", "T").target_parts)

    store = setup(spark, f"{scratch_dir}/stream")
    feed = f"{scratch_dir}/feed"
    stage_batches(staged, feed)
    checkpoint = f"{scratch_dir}/checkpoint"
    args = (spark, store, feed, staged.schema, "S", "T", ["id"], "ts", dt.datetime(2024, 1, 10), checkpoint)
    q = sync_stream(*args, max_files_per_trigger=1, fail_after_target=lambda epoch: epoch == 1)
    try:
        q.awaitTermination()
    except Exception:
        pass
    q = sync_stream(*args, max_files_per_trigger=1)
    q.awaitTermination()
    got = stream_target(read_target(spark, state_row(store, spark, "S", "T")))
    assert rows_of(got.collect()) == rows_of(expected.collect())
    batches = [r["batch_id"] for r in store.history(spark).collect()]
    assert sorted(batches) == sorted(set(batches))
    assert state_row(store, spark, "S", "T")["last_export_date"] == dt.datetime(2024, 1, 20)


def test_watermark_filter_reaches_the_parquet_scan(spark, scratch_dir):
    from tablesync.operators.state import filter_since

    path = f"{scratch_dir}/rows"
    changes(spark).write.parquet(path)
    plan = filter_since(spark.read.parquet(path), "ts", dt.datetime(2024, 1, 10))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThan(ts," in plan


def more_changes(spark):
    # Made-up changes that are staged after those of ``changes``.
    return spark.createDataFrame(
        [(1, "a9", ts(21), 4, "f4"), (7, "new", ts(22), 4, "f4"), (8, "new", ts(23), 5, "f5"), (None, "nk2", ts(24), 5, "f5")],
        ROWS,
    )


def run_stream(spark, store, feed, schema, checkpoint):
    query = sync_stream(
        spark, store, feed, schema, "S", "T", ["id"], "ts", dt.datetime(2024, 1, 20), checkpoint, max_files_per_trigger=1
    )
    query.awaitTermination()
    return stream_target(read_target(spark, state_row(store, spark, "S", "T")))


def test_streams_after_batch_syncs_merge_every_row_once(spark, scratch_dir):
    store, staged = setup(spark, scratch_dir), changes(spark)
    sync_table(spark, store, staged.where("batch_id = 1"), "S", "T")
    synced = sync_table(spark, store, staged.where("batch_id > 1"), "S", "T")
    before = spark.read.parquet(*synced.target_parts).collect()
    later = more_changes(spark)
    for b in (4, 5):
        later.where(F.col("batch_id") == b).coalesce(1).write.parquet(f"{scratch_dir}/feed/batch={b}")
    got = run_stream(spark, store, f"{scratch_dir}/feed", later.schema, f"{scratch_dir}/one").collect()
    expected = [r for r in before if r["id"] != 1] + [(1, "a9", ts(21)), (7, "new", ts(22)), (8, "new", ts(23)), (None, "nk2", ts(24))]
    assert rows_of(got) == rows_of(expected)

    other = spark.createDataFrame([(9, "second", ts(25), 6, "f6")], ROWS)
    other.coalesce(1).write.parquet(f"{scratch_dir}/feed2/batch=6")
    got = run_stream(spark, store, f"{scratch_dir}/feed2", later.schema, f"{scratch_dir}/two").collect()
    assert rows_of(got) == rows_of([*expected, (9, "second", ts(25))])
    # The first stream goes on where it stopped, although another one has written since.
    spark.createDataFrame([(10, "third", ts(26), 7, "f7")], ROWS).coalesce(1).write.parquet(f"{scratch_dir}/feed/batch=7")
    got = run_stream(spark, store, f"{scratch_dir}/feed", later.schema, f"{scratch_dir}/one").collect()
    assert rows_of(got) == rows_of([*expected, (9, "second", ts(25)), (10, "third", ts(26))])
    numbers = [r["batch_id"] for r in store.history(spark).collect()]
    assert sorted(numbers) == list(range(1, len(numbers) + 1))


def test_a_micro_batch_is_reduced_once_for_its_merge(spark, scratch_dir, monkeypatch):
    store, merges = setup(spark, scratch_dir), []

    def merge(session, state, delta, *args, **kwargs):
        keyed = delta.where("id IS NOT NULL")._jdf.queryExecution().optimizedPlan()
        merges.append((keyed.toString(), [r["id"] for r in delta.collect()]))
        return merge_into_buckets(session, state, delta, *args, **kwargs)

    monkeypatch.setattr(stream_sync, "merge_into_buckets", merge)
    # Made-up changes: a repeated row, rows without a key, and a key with two versions.
    later = more_changes(spark).union(spark.createDataFrame([(7, "new", ts(22), 4, "f4"), (8, "older", ts(21), 4, "f4")], ROWS))
    later.coalesce(1).write.parquet(f"{scratch_dir}/feed/batch=4")
    got = run_stream(spark, store, f"{scratch_dir}/feed", later.schema, f"{scratch_dir}/checkpoint").collect()
    ((plan, ids),) = merges
    # The merge reads the newest rows where they are kept, and rows without a key play no part in its join.
    assert "InMemoryRelation" in plan and "Union" not in plan.split("InMemoryRelation")[0]
    assert sorted(ids, key=str) == [1, 7, 8, None]
    kept = [(2, "b", ts(6)), (2, "b", ts(6)), (None, "n", ts(1))]
    assert rows_of(got) == rows_of([*kept, (1, "a9", ts(21)), (7, "new", ts(22)), (8, "new", ts(23)), (None, "nk2", ts(24))])


def test_replay_continues_a_store_in_use(spark, scratch_dir):
    store, staged = setup(spark, scratch_dir), changes(spark)
    first = sync_table(spark, store, staged, "S", "T")
    before = state_row(store, spark, "S", "T")
    replayed = replay_batches(
        spark, store, more_changes(spark), spark.read.parquet(*first.target_parts), "s", "t", before["last_export_date"], ["id"], "ts"
    ).collect()
    after = state_row(store, spark, "S", "T")
    assert store.state(spark).count() == 1
    assert (after["table_catalog"], after["table_columns"]) == ("c", "id,v,ts")
    assert after["last_export_date"] == dt.datetime(2024, 1, 24) and after["batch_id"] == 3
    assert rows_of(read_target(spark, after).collect()) == rows_of(replayed)
    assert rows_of(spark.read.parquet(*first.target_parts).collect()) != rows_of(replayed)
    following = sync_table(spark, store, spark.createDataFrame([(11, "x", ts(27), 8, "f8")], ROWS), "S", "T")
    assert rows_of(spark.read.parquet(*following.target_parts).collect()) == rows_of([*replayed, (11, "x", ts(27))])
    assert store.history(spark).count() == 4


def test_rows_that_cannot_be_placed_are_set_aside_and_the_rest_merged(spark, scratch_dir):
    store = setup(spark, scratch_dir)
    staged = changes(spark).union(spark.createDataFrame([(5, "no time", None, 3, "f3")], ROWS))
    result, path = sync_placeable(spark, store, staged, "S", "T", "id", "ts")
    bad = spark.read.parquet(path).select("id", "v", "reason").collect()
    assert rows_of(bad) == rows_of([(None, "nk", "null_key"), (5, "no time", "null_cursor")])
    merged = {(r["id"], r["v"]) for r in spark.read.parquet(*result.target_parts).collect()}
    assert merged == {(1, "a2"), (2, "b2"), (3, "c2"), (4, "old"), (None, "n")}


def test_a_sync_rewrites_only_the_buckets_it_touches(spark, scratch_dir):
    store = setup(spark, scratch_dir)
    rows = [(i, f"v{i}", ts(11), 1, "f1") for i in range(40)] + [(None, "no key", ts(11), 1, "f1")]
    first = sync_table(spark, store, spark.createDataFrame(rows, ROWS), "S", "T", rows_per_bucket=1)
    keyed = [p for p in first.target_parts if not p.endswith("none")]
    assert len(keyed) == 4 and len(first.target_parts) == 5  # four rows made up the table before
    change = spark.createDataFrame([(7, "changed", ts(12), 2, "f2")], ROWS)
    second = sync_table(spark, store, change, "S", "T")
    assert len(set(second.target_parts) - set(first.target_parts)) == 1 and len(second.target_parts) == 5
    before, after = (rows_of(spark.read.parquet(*r.target_parts).collect()) for r in (first, second))
    assert set(map(str, after)) - set(map(str, before)) == {str(rows_of([(7, "changed", ts(12))])[0])}
    assert len(after) == len(before)
    keyless = spark.createDataFrame([(None, "another", ts(13), 3, "f3")], ROWS)
    third = sync_table(spark, store, keyless, "S", "T")
    assert set(second.target_parts) < set(third.target_parts) and len(third.target_parts) == 6


def test_many_tables_sync_together_and_one_failure_leaves_the_others(spark, scratch_dir):
    store = setup(spark, scratch_dir)
    row = state_row(store, spark, "S", "T")
    names = [f"T{i}" for i in range(5)]
    states = [tuple((row | {"table_name": n})[f.name] for f in STATE_SCHEMA.fields) for n in names]
    store.write_state(spark.createDataFrame(states, STATE_SCHEMA), 0)

    def sources(_, table):
        rows = changes(spark)
        return rows.selectExpr("CAST(raise_error('lost') AS bigint) AS id", "* EXCEPT (id)") if table == "T3" else rows

    with pytest.raises(ExceptionGroup, match="1 of 6") as failed:
        sync_pending(spark, store, sources)
    assert failed.value.exceptions[0].__notes__ == ["while syncing S.T3"]
    history = {r["table_name"]: (r["rows_inserted"], r["rows_updated"]) for r in store.history(spark).collect()}
    assert history == dict.fromkeys(["T", "T0", "T1", "T2", "T4"], (3, 3))


def test_buckets_split_as_the_table_grows(spark, scratch_dir):
    store, per_bucket = setup(spark, scratch_dir), 20
    expected = {}
    for day in range(11, 16):
        # Each sync brings many new keys and changes some old ones.
        rows = [(i, f"v{day}-{i}", ts(day), 1, "f") for i in [*range(day * 1000, day * 1000 + 100), *list(expected)[:10]]]
        expected |= {r[0]: r[1] for r in rows}
        result = sync_table(spark, store, spark.createDataFrame(rows, ROWS), "S", "T", rows_per_bucket=per_bucket)
        got = {r["id"]: r["v"] for r in spark.read.parquet(*result.target_parts).collect()}
        assert {k: v for k, v in got.items() if k in expected} == expected
    keyed = [p for p in result.target_parts if not p.endswith("none")]
    assert len(keyed) >= 8
    change = spark.createDataFrame([(11_050, "changed", ts(20), 2, "f")], ROWS)
    last = sync_table(spark, store, change, "S", "T", rows_per_bucket=per_bucket)
    assert len(set(result.target_parts) - set(last.target_parts)) == 1
    rows = spark.read.parquet(*last.target_parts)
    assert rows.count() == len(expected) + 4 and rows.where("id = 11050").collect()[0]["v"] == "changed"


def test_a_table_without_keys_can_be_synced_again(spark, scratch_dir):
    spark.createDataFrame([(None, "n", ts(1))], "id bigint, v string, ts timestamp").write.parquet(f"{scratch_dir}/rows")
    store = setup(spark, scratch_dir)
    row = state_row(store, spark, "S", "T")
    values = row | {"target_path": f"{scratch_dir}/rows"}
    store.write_state(spark.createDataFrame([tuple(values[f.name] for f in STATE_SCHEMA.fields)], STATE_SCHEMA), 1)
    for day, key in ((11, None), (12, 1), (13, 1)):
        result = sync_table(spark, store, spark.createDataFrame([(key, f"v{day}", ts(day), 1, "f")], ROWS), "S", "T")
    got = {(r["id"], r["v"]) for r in spark.read.parquet(*result.target_parts).collect()}
    assert got == {(None, "n"), (None, "v11"), (1, "v13")}


def test_pending_tables_are_synced_and_others_left(spark, scratch_dir):
    store = setup(spark, scratch_dir)
    control = spark.createDataFrame(
        [("c", "S", "U", "id,v,ts", "parquet", "N", dt.datetime(1970, 1, 1), "ts", "id", "TRUE"),
         ("c", "S", "V", "id,v,ts", "parquet", "Y", dt.datetime(1970, 1, 1), "ts", "id", "false")], STATE
    )
    store.write_state(state_from_control(control), 0)
    asked = []

    def sources(schema, table):
        asked.append(table)
        return changes(spark)

    results = sync_pending(spark, store, sources)
    assert asked == ["T"] and [(r.table, r.rows_inserted, r.rows_updated) for r in results] == [("T", 3, 3)]
    assert [(r["table_name"], r["rows_total"]) for r in store.history(spark).collect()] == [("T", 6)]

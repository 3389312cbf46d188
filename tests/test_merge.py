"""Upsert semantics on small made-up rows, checked against a brute-force merge in Python."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import rows_of
from tablesync.operators.merge import latest_per_key, merge_metrics, merge_upsert, split_matched
from tablesync.operators.state import filter_since

SCHEMA = "id bigint, v string, ts timestamp_ntz"


def day(d):
    return None if d is None else dt.datetime(2024, 1, d)


def edge_case_frames(spark):
    target = [(1, "a", 5), (2, "b", 10), (3, "c", 5), (9, "i", 5), (9, "j", 6), (None, "x", 5)]
    source = [
        (1, "a2", 11), (2, None, 12), (4, "d", 11), (5, "e", 10), (6, "f", 9), (7, "g", None),
        (8, "h", 11), (8, "h2", 13), (9, "k", 11), (None, "y", 11), (None, "z", 12),
    ]
    t = spark.createDataFrame([(i, v, day(d)) for i, v, d in target], SCHEMA)
    s = spark.createDataFrame([(i, v, day(d)) for i, v, d in source], SCHEMA)
    return t, s


def test_merge_edge_cases(spark):
    target, source = edge_case_frames(spark)
    delta = latest_per_key(filter_since(source, "ts", dt.datetime(2024, 1, 10)), ["id"], ["ts"])
    out = merge_upsert(target, delta, ["id"])
    expected = [
        (1, "a2", day(11)), (2, None, day(12)), (3, "c", day(5)), (4, "d", day(11)), (8, "h2", day(13)),
        (9, "k", day(11)), (9, "k", day(11)), (None, "x", day(5)), (None, "y", day(11)), (None, "z", day(12)),
    ]
    assert rows_of(out.collect()) == rows_of(expected)
    m = merge_metrics(target, delta, ["id"]).first()
    assert (m["rows_updated"], m["rows_inserted"], m["rows_total"]) == (4, 4, 8)


def brute_merge(target, delta):
    keys = {r[0]: r for r in delta if r[0] is not None}
    present = {r[0] for r in target if r[0] is not None}
    out = [keys.get(r[0], r) if r[0] is not None else r for r in target]
    out += [r for r in delta if r[0] is None or r[0] not in present]
    return out


def brute_latest(rows):
    best = {}
    for r in rows:
        if r[0] is None:
            continue
        rank = (r[2] is not None, r[2], r[1] is not None, r[1])
        if r[0] not in best or rank > best[r[0]][0]:
            best[r[0]] = (rank, r)
    return [v[1] for v in best.values()] + [r for r in rows if r[0] is None]


row = st.tuples(
    st.one_of(st.none(), st.integers(0, 6)),
    st.one_of(st.none(), st.sampled_from(["a", "b", "NULL", ""])),
    st.one_of(st.none(), st.integers(1, 28)),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(row, max_size=12), st.lists(row, max_size=12))
def test_merge_matches_brute_force(spark, target_rows, source_rows):
    t = [(i, v, day(d)) for i, v, d in target_rows]
    s = [(i, v, day(d)) for i, v, d in source_rows]
    tdf = spark.createDataFrame(t, SCHEMA)
    sdf = spark.createDataFrame(s, SCHEMA)
    delta = latest_per_key(sdf, ["id"], ["ts"])
    assert rows_of(delta.collect()) == rows_of(brute_latest(s))
    assert rows_of(merge_upsert(tdf, delta, ["id"]).collect()) == rows_of(brute_merge(t, brute_latest(s)))


@settings(max_examples=10, deadline=None)
@given(st.lists(row, max_size=10), st.lists(row, max_size=10))
def test_merging_twice_equals_once(spark, target_rows, source_rows):
    t = spark.createDataFrame([(i, v, day(d)) for i, v, d in target_rows if i is not None], SCHEMA)
    s = spark.createDataFrame([(i, v, day(d)) for i, v, d in source_rows if i is not None], SCHEMA)
    delta = latest_per_key(s, ["id"], ["ts"])
    once = merge_upsert(t, delta, ["id"])
    twice = merge_upsert(once, delta, ["id"])
    assert rows_of(once.collect()) == rows_of(twice.collect())


def test_newer_only_keeps_newer_target_rows(spark):
    target = spark.createDataFrame([(1, "new", day(20)), (2, "old", day(1)), (3, "none", None)], SCHEMA)
    delta = spark.createDataFrame([(1, "late", day(15)), (2, "fresh", day(2)), (3, "any", day(1))], SCHEMA)
    out = merge_upsert(target, delta, ["id"], newer_only=["ts"])
    assert rows_of(out.collect()) == rows_of([(1, "new", day(20)), (2, "fresh", day(2)), (3, "any", day(1))])


def test_latest_per_key_is_one_aggregate_without_python(spark):
    df = spark.createDataFrame([(1, "a", day(1))], SCHEMA)
    plan = latest_per_key(df, ["id"], ["ts"])._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_hot_key_is_reduced_before_the_shuffle(spark):
    # One key carries a third of the changes; the newest-per-key step must combine it map-side.
    hot = [(7, f"v{i}", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i)) for i in range(3000)]
    cold = [(100 + i, "c", dt.datetime(2024, 1, 2)) for i in range(6000)]
    odd = [(None, "n", None), (None, "n", None), (8, None, None)]
    rows = hot + cold + odd
    changes = spark.createDataFrame(rows, SCHEMA).repartition(16)
    newest = latest_per_key(changes, ["id"], ["ts"])
    plan = newest._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan
    assert rows_of(newest.collect()) == rows_of(brute_latest(rows))
    target = spark.createDataFrame([(7, "old", day(1)), (7, "old2", day(1)), (5, "keep", day(3))], SCHEMA)
    expected = brute_merge([(7, "old", day(1)), (7, "old2", day(1)), (5, "keep", day(3))], brute_latest(rows))
    assert rows_of(merge_upsert(target, newest, ["id"]).collect()) == rows_of(expected)


def test_only_rows_that_the_delta_may_match_are_joined(spark):
    rows = [(i, "a", day(1)) for i in range(1000)] + [(None, "n", day(1))]
    delta = spark.createDataFrame([(i, "b", day(2)) for i in (3, 500, 2000)] + [(None, "m", day(2))], SCHEMA)
    matched, others = split_matched(spark.createDataFrame(rows, SCHEMA), delta, ["id"])
    assert {3, 500} <= {r["id"] for r in matched.collect()} and matched.count() < 10
    assert rows_of(matched.collect() + others.collect()) == rows_of(rows)


def test_a_merge_shuffles_whole_rows_of_each_side_once(spark, scratch_dir):
    for name, value in (("target", "a"), ("changes", "b")):
        spark.createDataFrame([(i, value, day(1)) for i in range(9)], SCHEMA).write.parquet(f"{scratch_dir}/{name}")
    target, changes = (spark.read.parquet(f"{scratch_dir}/{name}") for name in ("target", "changes"))
    merged = merge_upsert(target, latest_per_key(changes, ["id"], ["ts"]), ["id"])
    plan = merged._jdf.queryExecution().executedPlan().toString()
    # One for the target, one for the changes, and one for changes without a key, which has no rows to send.
    assert plan.count("Exchange hashpartitioning") == 3

"""Changes that syncs have lost, on small made-up rows."""

from __future__ import annotations

from helpers import rows_of
from tablesync.operators.versions import lost_changes

SCHEMA = "id bigint, v string, ts bigint, batch_id bigint"


def test_only_keys_that_are_behind_are_compared_whole(spark):
    target = spark.createDataFrame([(1, "a", 5, None), (2, "b", 5, None), (2, "b", 6, None), (3, "c", None, None)], SCHEMA)
    staged = spark.createDataFrame(
        [(1, "a1", 5, 1), (2, "b1", 7, 1), (2, "b2", 7, 2), (3, "c1", 1, 1), (4, "d1", 2, 1), (4, "d0", 1, 2), (None, "n", 9, 1), (5, "x", None, 1)],
        SCHEMA,
    )
    lost = lost_changes(target, staged, "id", ["ts", "batch_id"])
    assert rows_of(lost.collect()) == rows_of([(2, "b2", 7, 2, 6), (3, "c1", 1, 1, None), (4, "d1", 2, 1, None)])
    # Rows are left out by a broadcast of the keys that are behind, before the newest one of each key is found.
    plan = lost._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("max_by") < plan.index("bit_or")

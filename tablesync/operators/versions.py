"""Every version of a synced row over time: validity periods, and changes that syncs have lost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.operators.merge import split_matched


def version_history(target: DataFrame, staged: DataFrame, key: str, ts_column: str) -> DataFrame:
    """The distinct versions of each key in both frames, with ``valid_to`` and ``is_current``.

    A version is valid from its cursor to the key's next greater one. Versions with equal cursors share
    their period; rows without key or cursor have none and are left out. The next cursor is looked for
    within a day first and then among the days' first ones, so that a key which changes all the time is
    never sorted in one piece.
    """
    versions = target.unionByName(staged.select(*target.columns)).where(
        F.col(key).isNotNull() & F.col(ts_column).isNotNull()
    ).distinct()
    times = versions.select(key, ts_column).distinct().withColumn("_day", F.to_date(ts_column))
    days = times.groupBy(key, "_day").agg(F.min(ts_column).alias("_first"))
    days = days.withColumn("_next_day", F.lead("_first").over(Window.partitionBy(key).orderBy("_day")))
    next_time = F.lead(ts_column).over(Window.partitionBy(key, "_day").orderBy(ts_column))
    periods = times.withColumn("_next", next_time).join(days, [key, "_day"])
    periods = periods.select(key, ts_column, F.coalesce("_next", "_next_day").alias("valid_to"))
    return versions.join(periods, [key, ts_column]).select(
        *target.columns, "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def lost_changes(target: DataFrame, staged: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The newest staged row of each key that the target lacks or holds only in older versions.

    ``order`` ranks a key's rows, its cursor first. Adds ``target_time``, the target's greatest cursor.

    Keys and cursors alone tell which keys are behind, so that only the rows of those are shuffled whole.
    """
    ts_column = order[0]
    rows = staged.where(F.col(key).isNotNull() & F.col(ts_column).isNotNull())
    held = target.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.max(ts_column).alias("target_time"))
    newest_time = rows.groupBy(key).agg(F.max(ts_column).alias("_newest"))
    behind = newest_time.join(held, F.col(key) == F.col("_key"), "left").where(
        F.col("target_time").isNull() | (F.col("_newest") > F.col("target_time"))
    )
    candidates, _ = split_matched(rows, behind.select(key), [key])
    newest = candidates.groupBy(key).agg(F.max_by(F.struct(*staged.columns), F.struct(*order)).alias("_row"))
    joined = newest.select("_row.*").join(held, F.col(key) == F.col("_key"), "left").drop("_key")
    return joined.where(F.col("target_time").isNull() | (F.col(ts_column) > F.col("target_time")))

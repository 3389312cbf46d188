"""Checks on staged changes before and after a merge: unplaceable rows, lost rows, duplicates, skew."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.operators.state import watermark_literal

TIME_TEXT = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"


def quarantine_reason(key: str, ts_column: str):
    """'null_key' for a row without a key, else 'null_cursor' for one without a cursor, else NULL."""
    return F.when(F.col(key).isNull(), F.lit("null_key")).when(F.col(ts_column).isNull(), F.lit("null_cursor"))


def split_unplaceable(df: DataFrame, key: str, ts_column: str) -> tuple[DataFrame, DataFrame]:
    """``(placeable, quarantined)``: rows a sync can place, and the rest with a ``reason`` column."""
    reason = quarantine_reason(key, ts_column)
    good = df.where(F.col(key).isNotNull() & F.col(ts_column).isNotNull())
    bad = df.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return good, bad


def dropped_changes(df: DataFrame, ts_column: str, watermark: dt.datetime | str, keep: Sequence[str]) -> DataFrame:
    """Rows a strict filter at the watermark loses, with the reason: 'null_cursor', 'tie' or 'late'."""
    wm = watermark_literal(watermark, df.schema[ts_column].dataType)
    ts = F.col(ts_column)
    reason = F.when(ts.isNull(), "null_cursor").when(ts == wm, "tie").when(ts < wm, "late")
    return df.select(*keep, reason.alias("reason")).where(F.col("reason").isNotNull())


def change_loss_by_batch(df: DataFrame, ts_column: str, table: str) -> DataFrame:
    """Per batch: its rows, and how many a strict filter at its own file's watermark would lose."""
    wm_text = F.regexp_extract("file_name", f"{table}-INC-({TIME_TEXT})", 1)
    wm = F.when(wm_text != "", wm_text).try_cast(df.schema[ts_column].dataType)
    ts = F.col(ts_column)
    per_batch = df.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ts < wm).alias("late"),
        F.count_if(ts == wm).alias("ties"),
        F.count_if(ts.isNull()).alias("null_cursor"),
    )
    return per_batch.withColumn(
        "lost_share", ((F.col("late") + F.col("ties") + F.col("null_cursor")) / F.col("rows")).cast("double")
    )


def duplicate_keys(df: DataFrame, key: str, ts_column: str) -> DataFrame:
    """Keys staged more than once: rows, distinct rows and the range of their cursors.

    Rows are first grouped whole, which spreads one hot key's versions over many tasks, then per key;
    both aggregates combine map-side.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    exact = df.where(F.col(key).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        exact.groupBy(key)
        .agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min(ts_column).alias("first_updated_at"),
            F.max(ts_column).alias("last_updated_at"),
        )
        .where(F.col("rows") > 1)
    )


def key_copies(df: DataFrame, key: str) -> DataFrame:
    """``key, copies``: non-NULL keys held by more than one row."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def top_changed_keys(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most rows, ties to the smaller key, ranked from 1.

    Counting combines map-side; the top ``k`` are taken per partition before one small final sort.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("changes"))
    top = counts.orderBy(F.col("changes").desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col(key).asc()))
    return top.select(rank.cast("int").alias("rank"), key, "changes")


def approx_changed_keys(df: DataFrame, key: str, group: str = "batch_id", rsd: float = 0.01) -> DataFrame:
    """Per group, an estimate of the distinct non-NULL keys (HyperLogLog++, relative error ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(key, rsd).cast("double").alias("changed_keys"))

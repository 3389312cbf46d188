"""Sync state: finding a table's watermark, filtering past it, and advancing it.

The state table holds one row per table with ``last_export_date``, the largest cursor value copied so
far, as a zoneless UTC wall time. A row is newer than the watermark only when its cursor is strictly
greater: rows equal to it, older rows and rows without a cursor are not copied again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators.names import TID


def timestamp_text(value: dt.datetime | str) -> str:
    """A wall time as 'YYYY-MM-DD HH:MM:SS.ffffff'; microseconds are kept so no boundary row repeats."""
    if isinstance(value, str):
        return value
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value.strftime("%Y-%m-%d %H:%M:%S.%f")


def watermark_literal(value: dt.datetime | str, data_type: T.DataType) -> Column:
    """A literal of the cursor column's own type, built from text so Parquet filter pushdown applies.

    The text is a UTC wall time; the session zone is UTC, so casting it to ``timestamp`` gives the
    instant and casting it to ``timestamp_ntz`` keeps the wall time.
    """
    return F.lit(timestamp_text(value)).cast(data_type)


def filter_since(df: DataFrame, ts_column: str, watermark: dt.datetime | str) -> DataFrame:
    """Rows whose cursor is strictly greater than the watermark; NULL cursors drop out."""
    data_type = df.schema[ts_column].dataType
    return df.where(F.col(ts_column) > watermark_literal(watermark, data_type))


def lookup_state(state: DataFrame, schema: str, table: str | None = None) -> DataFrame:
    """State rows of a schema, or of one table, comparing names without regard to case."""
    cond = F.lower(F.col("table_schema")) == F.lower(F.lit(schema))
    if table is not None:
        cond = cond & (F.lower(F.col("table_name")) == F.lower(F.lit(table)))
    return state.where(cond)


def watermark_frame(state: DataFrame, schema: str, table: str) -> DataFrame:
    """One row, ``last_export_date``: the table's stored watermark, NULL when the state lacks it."""
    return lookup_state(state, schema, table).agg(F.max("last_export_date").alias("last_export_date"))


def stored_watermark(state: DataFrame, schema: str, table: str) -> dt.datetime | None:
    """The table's stored watermark as a Python value; a single control value read on the driver."""
    row = watermark_frame(state, schema, table).first()
    return None if row is None else row["last_export_date"]


def delta_from_state(df: DataFrame, state: DataFrame, schema: str, table: str, ts_column: str) -> DataFrame:
    """Rows newer than their table's watermark, read from the state table inside the same plan.

    The watermark enters as an uncorrelated scalar subquery. No state row means no watermark, and the
    comparison with NULL keeps nothing.
    """
    data_type = df.schema[ts_column].dataType
    wm = watermark_frame(state, schema, table).scalar()
    return df.where(F.col(ts_column) > wm.cast(data_type))


def count_delta(df: DataFrame, ts_column: str, watermark: dt.datetime | str) -> DataFrame:
    """One row, ``rows_waiting``: how many rows a sync past the watermark would copy."""
    return filter_since(df, ts_column, watermark).agg(F.count(F.lit(1)).alias("rows_waiting"))


def high_watermark(df: DataFrame, ts_column: str, alias: str = "high_watermark") -> DataFrame:
    """One row: the largest non-NULL cursor value as a zoneless UTC wall time, microseconds kept."""
    return df.agg(F.max(F.col(ts_column)).cast(T.TimestampNTZType()).alias(alias))


def pending_tables(state: DataFrame) -> DataFrame:
    """Tables waiting for each phase.

    'initial': not yet copied. 'incremental': copied and marked incremental (text compared without
    case). A state row may qualify for neither; repeated state rows count once.
    """
    rows = state.distinct()
    cols = [*TID, "ts_column", "key_column", "last_export_date"]
    initial = rows.where(F.col("copy_done") == "N").select(*cols, F.lit("initial").alias("phase"))
    incremental = rows.where(
        (F.col("copy_done") == "Y") & (F.lower(F.col("incremental")) == "true")
    ).select(*cols, F.lit("incremental").alias("phase"))
    return initial.unionByName(incremental)


def table_maxima(df: DataFrame, schema: str, table: str, ts_column: str) -> DataFrame:
    """One row ``table_schema, table_name, max_cursor``: a table's largest cursor, zoneless UTC."""
    return df.agg(F.max(F.col(ts_column)).cast(T.TimestampNTZType()).alias("max_cursor")).select(
        F.lit(schema).alias("table_schema"), F.lit(table).alias("table_name"), "max_cursor"
    )


def advance_watermark(state: DataFrame, maxima: DataFrame) -> DataFrame:
    """Move each synced table's watermark up to its largest cursor and mark it copied.

    ``maxima`` holds ``table_schema, table_name, max_cursor`` for the tables just synced, matched to
    the state without regard to case. The watermark never falls, and a NULL maximum leaves it as it
    was while still marking the table copied. Other rows and columns are unchanged.
    """
    m = maxima.select(
        F.lower("table_schema").alias("_m_schema"),
        F.lower("table_name").alias("_m_table"),
        F.col("max_cursor").alias("_m_cursor"),
        F.lit(True).alias("_m_hit"),
    )
    rows = state.distinct()
    joined = rows.join(
        m,
        (F.lower(F.col("table_schema")) == F.col("_m_schema"))
        & (F.lower(F.col("table_name")) == F.col("_m_table")),
        "left",
    )
    hit = F.coalesce(F.col("_m_hit"), F.lit(False))
    copy_type = state.schema["copy_done"].dataType
    done = F.lit(True) if isinstance(copy_type, T.BooleanType) else F.lit("Y")
    out = joined.withColumn(
        "last_export_date",
        F.when(hit, F.greatest(F.col("last_export_date"), F.col("_m_cursor"))).otherwise(
            F.col("last_export_date")
        ),
    ).withColumn("copy_done", F.when(hit, done).otherwise(F.col("copy_done")))
    return out.select(*state.columns)

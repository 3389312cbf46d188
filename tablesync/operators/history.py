"""The load logs: the target's bulk-load log and the migration's own sync history.

The migration's history is stored as text (counts, times and file names as written). These functions
give it types, filter it for the report tabs and summarise it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.timestamps import normalize_timestamp

LOADED_STATUSES = ("LOADED", "PARTIALLY_LOADED")


def count_text(col: str | Column) -> Column:
    """A logged count as an integer; '', 'None' or any non-integer text gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.trim(c).rlike(r"^[+-]?\d+$"), F.trim(c).try_cast(T.LongType()))


def normalize_sync_history(sync_history: DataFrame) -> DataFrame:
    """Typed history rows: integer counts, UTC load times and file names without trailing commas."""
    return sync_history.select(
        "database_name",
        "schema_name",
        "table_name",
        "load_type",
        F.regexp_replace("file_name", ",+$", "").alias("file_name"),
        count_text("no_of_rows").alias("rows_total"),
        count_text("no_of_updates").alias("rows_updated"),
        count_text("no_of_insert").alias("rows_inserted"),
        normalize_timestamp("loaded_at").alias("loaded_at"),
    )


def logged_times(sync_history: DataFrame) -> DataFrame:
    """``file_name, loaded_at, loaded_at_utc`` for every history row."""
    return sync_history.select("file_name", "loaded_at", normalize_timestamp("loaded_at").alias("loaded_at_utc"))


def incremental_volume_by_table(sync_history: DataFrame) -> DataFrame:
    """Monthly incremental syncs per table: loads, rows inserted and rows updated.

    Unreadable times are left out; unreadable counts count as 0.
    """
    rows = sync_history.where(F.col("load_type") == "INCREMENTAL").select(
        "schema_name",
        "table_name",
        F.trunc(normalize_timestamp("loaded_at"), "month").alias("month"),
        F.coalesce(count_text("no_of_insert"), F.lit(0)).alias("ins"),
        F.coalesce(count_text("no_of_updates"), F.lit(0)).alias("upd"),
    )
    return (
        rows.where(F.col("month").isNotNull())
        .groupBy("schema_name", "table_name", "month")
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.sum("ins").cast("bigint").alias("rows_inserted"),
            F.sum("upd").cast("bigint").alias("rows_updated"),
        )
    )


def incremental_history(sync_history: DataFrame, schema: str, table: str | None = None) -> DataFrame:
    """The incremental loads recorded for a schema's tables, or one of them; names without case."""
    wanted = (F.lower(F.col("schema_name")) == schema.lower()) & (F.col("load_type") == "INCREMENTAL")
    if table is not None:
        wanted = wanted & (F.lower(F.col("table_name")) == table.lower())
    return sync_history.where(wanted)


def initial_load_files(load_history: DataFrame, schema: str, table: str) -> DataFrame:
    """The target's load-log rows of one table, failed attempts included, names compared without case."""
    return load_history.where(
        (F.lower(F.col("schema_name")) == F.lower(F.lit(schema)))
        & (F.lower(F.col("table_name")) == F.lower(F.lit(table)))
    ).select("file_name", "last_load_time", "status", "row_count", "row_parsed")


def initial_history_rows(load_history: DataFrame) -> DataFrame:
    """The target's successful bulk loads as typed INITIAL history rows, repeated log rows once."""
    return (
        load_history.distinct()
        .where(F.col("status").isin(*LOADED_STATUSES))
        .select(
            F.col("schema_name").alias("table_schema"),
            "table_name",
            F.lit("INITIAL").alias("load_type"),
            "file_name",
            F.col("row_parsed").alias("rows_total"),
            F.lit(None).cast("bigint").alias("rows_updated"),
            F.col("row_count").alias("rows_inserted"),
            F.col("error_count").alias("errors_seen"),
            F.col("last_load_time").alias("loaded_at"),
            "status",
        )
    )


def load_error_summary(load_history: DataFrame) -> DataFrame:
    """Per target table: files, attempts, failed and partial attempts, rows in error, all loaded.

    Two grouped aggregates (per file, then per table) replace a distinct count, and both combine
    map-side, so a table loaded from many files is not gathered into one task.
    """
    per_file = load_history.distinct().groupBy("schema_name", "table_name", "file_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "LOAD_FAILED").alias("failed"),
        F.count_if(F.col("status") == "PARTIALLY_LOADED").alias("partial"),
        F.sum("error_count").alias("errors"),
        F.bool_or(F.col("status") == "LOADED").alias("loaded"),
    )
    return per_file.groupBy("schema_name", "table_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum("failed").cast("bigint").alias("failed_attempts"),
        F.sum("partial").cast("bigint").alias("partial_attempts"),
        F.sum("errors").cast("bigint").alias("error_rows"),
        F.bool_and("loaded").alias("all_loaded"),
    )


def load_timeline(initial: DataFrame, incremental: DataFrame, schema: str, table: str) -> DataFrame:
    """One table's loads with the rows the target should have after each; names without case.

    Both frames are sync histories: the initial loads come from the first, the incremental ones from the
    second. Repeated log rows count once, unreadable counts as 0, loads without a readable time drop out.
    Only the sums of whole days are added up in one task; the loads of a day are added to those before it.
    """
    wanted = (F.lower("schema_name") == schema.lower()) & (F.lower("table_name") == table.lower())
    loads = (
        initial.where(wanted & (F.col("load_type") == "INITIAL")).distinct()
        .unionByName(incremental.where(wanted & (F.col("load_type") == "INCREMENTAL")).distinct())
    )
    typed = normalize_sync_history(loads).where(F.col("loaded_at").isNotNull()).select(
        "load_type", "file_name", "loaded_at",
        F.coalesce("rows_inserted", F.lit(0)).alias("rows_inserted"),
        F.coalesce("rows_updated", F.lit(0)).alias("rows_updated"),
    )
    typed = typed.withColumn("_day", F.to_date("loaded_at"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = typed.groupBy("_day").agg(F.sum("rows_inserted").alias("_rows")).select(
        "_day", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    so_far = Window.partitionBy("_day").orderBy("loaded_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows_after = F.col("_before") + F.sum("rows_inserted").over(so_far)
    return typed.join(days, "_day").withColumn("rows_after", rows_after).drop("_day", "_before")


def wait_by_file(staged: DataFrame, loads: DataFrame, ts_column: str) -> DataFrame:
    """Per staged file the hours from its rows' changes to the first incremental load that names it.

    A load may name several files, each followed by a comma. The times are summed up per file before
    the join, so a large file costs one row there.
    """
    named = loads.where(F.col("load_type") == "INCREMENTAL").select(
        F.explode(F.split("file_name", ",")).alias("file_name"), normalize_timestamp("loaded_at").alias("loaded_at")
    )
    first = named.where("file_name <> ''").groupBy("file_name").agg(F.min("loaded_at").alias("loaded_at"))
    # Counted from a near date, the mean of the microseconds is exact enough.
    epoch = F.unix_micros(F.lit("2024-01-01 00:00:00").cast("timestamp"))
    changed = F.unix_micros(F.col(ts_column).cast("timestamp")) - epoch
    files = staged.groupBy("file_name").agg(
        F.count(ts_column).alias("changes"), F.max(changed).alias("_last"), F.avg(changed).alias("_mean"), F.min(changed).alias("_first")
    )
    loaded = F.unix_micros(F.col("loaded_at").cast("timestamp")) - epoch
    hours = [((loaded - F.col(c)) / F.lit(3_600_000_000.0)).alias(n) for c, n in (("_last", "min_hours"), ("_mean", "avg_hours"), ("_first", "max_hours"))]
    return files.join(first, "file_name", "left").select("file_name", "loaded_at", "changes", *hours)

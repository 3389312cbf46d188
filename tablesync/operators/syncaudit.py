"""Checks of the sync's own records: repeated syncs of one file, staged batches never merged, lag.

A sync that runs twice for one staged file inserts the rows the first time and then finds every one
of them matched, so the second run logs zero inserts and counts all of them as updates. Staged files
that no incremental history row names were exported but never merged. A table whose newest staged
cursor is far past its stored watermark has syncs that fell behind.

All of them are grouped aggregates that combine map-side. A staged file's table and watermark are cut out
of its path at fixed marks, which is cheap enough to do for every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_KEY = ["schema_name", "table_name", "file_name"]


def staged_table(file_name: Column) -> tuple[Column, Column]:
    """The schema and table of a staged file, whose path ends in <schema>/<table>/<file name>.

    Both are empty for a path without these folders and NULL for a NULL path.
    """
    parts = F.split(file_name, "/")
    inside = F.size(parts) >= 3
    return tuple(
        F.when(inside, F.try_element_at(parts, F.lit(i))).when(file_name.isNotNull(), F.lit("")) for i in (-3, -2)
    )


def repeated_sync_files(history: DataFrame) -> DataFrame:
    """Staged files with more than one INCREMENTAL history row, and whether the repeats are replays.

    ``history`` is the typed history (``normalize_sync_history``). The first run of a file is its
    earliest load (unreadable times last); among runs logged at the same time the one that inserted
    most comes first, since a replay inserts nothing. ``replayed`` is true when every later run
    inserted nothing and updated exactly as many rows as the first run inserted and updated.
    Unreadable counts add 0 to the sums.
    """
    inc = history.where(F.col("load_type") == "INCREMENTAL").select(
        *FILE_KEY, "loaded_at", "rows_inserted", "rows_updated"
    )
    rank = F.struct(
        F.col("loaded_at").isNull(),
        F.col("loaded_at"),
        F.col("rows_inserted").isNull(),
        -F.col("rows_inserted"),
        F.col("rows_updated").isNull(),
        F.col("rows_updated"),
    )
    per_file = (
        inc.groupBy(*FILE_KEY)
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.min_by(F.struct("rows_inserted", "rows_updated"), rank).alias("_first"),
            F.sum(F.coalesce("rows_inserted", F.lit(0))).alias("_ins"),
            F.sum(F.coalesce("rows_updated", F.lit(0))).alias("_upd"),
        )
        .where(F.col("runs") > 1)
        .select(
            *FILE_KEY,
            "runs",
            "first_loaded_at",
            "last_loaded_at",
            F.col("_first.rows_inserted").alias("first_rows_inserted"),
            F.col("_first.rows_updated").alias("first_rows_updated"),
            (F.col("_ins") - F.coalesce("_first.rows_inserted", F.lit(0))).cast("bigint").alias("later_rows_inserted"),
            (F.col("_upd") - F.coalesce("_first.rows_updated", F.lit(0))).cast("bigint").alias("later_rows_updated"),
        )
    )
    # Count the runs that look like a replay of the first one; the first run itself counts only when
    # it inserted nothing, so ``replayed`` holds when all the other runs match.
    first_total = F.col("first_rows_inserted") + F.col("first_rows_updated")
    replay = F.coalesce(
        (F.coalesce(F.col("rows_inserted"), F.lit(0)) == 0) & (F.col("rows_updated") == first_total), F.lit(False)
    )
    first_is_replay = F.coalesce(
        (F.coalesce(F.col("first_rows_inserted"), F.lit(0)) == 0) & (F.col("first_rows_updated") == first_total),
        F.lit(False),
    )
    matches = (
        inc.join(per_file.select(*FILE_KEY, "first_rows_inserted", "first_rows_updated"), FILE_KEY)
        .groupBy(*FILE_KEY)
        .agg(F.count_if(replay).alias("_replays"), F.max(first_is_replay.cast("int")).alias("_first_replay"))
    )
    return per_file.join(matches, FILE_KEY).select(
        *[F.col(c) for c in per_file.columns],
        ((F.col("_replays") - F.col("_first_replay")) == F.col("runs") - 1).alias("replayed"),
    )


def staged_file_summary(staged: DataFrame, cursor: str) -> DataFrame:
    """One row per staged file: its table, batch, rows and cursor range (zoneless UTC)."""
    cur = F.col(f"`{cursor}`").cast(T.TimestampNTZType())
    per_file = staged.groupBy("file_name").agg(
        F.min("batch_id").alias("batch_id"),
        F.count(F.lit(1)).alias("staged_rows"),
        F.min(cur).alias("min_cursor"),
        F.max(cur).alias("max_cursor"),
    )
    schema, table = staged_table(F.col("file_name"))
    return per_file.select(schema.alias("table_schema"), table.alias("table_name"), *per_file.columns)


def stage_orphans(files: DataFrame, history: DataFrame) -> DataFrame:
    """Staged files (``staged_file_summary``) that no INCREMENTAL history row names: never merged."""
    merged = history.where(F.col("load_type") == "INCREMENTAL").select("file_name").distinct()
    return files.join(merged, "file_name", "left_anti").select(
        "table_schema", "table_name", "batch_id", "file_name", "staged_rows", "min_cursor", "max_cursor"
    )


def watermark_gaps(state: DataFrame, staged: DataFrame, cursor: str, history: DataFrame) -> DataFrame:
    """Per copied, incremental table of the typed state: how far its staged rows run past its watermark.

    ``state`` is the typed state (``state_from_control``), ``staged`` the staged rows with their
    ``file_name``, ``history`` the typed history. Names are compared without case. ``lag_hours`` is the
    newest staged cursor minus the watermark.
    """
    tables = state.where(F.col("copy_done") & F.col("incremental")).select(
        "table_schema", "table_name", "ts_column", F.col("last_export_date").alias("watermark")
    )
    keyed = tables.select("*", F.lower("table_schema").alias("_s"), F.lower("table_name").alias("_t"))
    staged_schema, staged_name = staged_table(F.col("file_name"))
    rows = staged.select(
        F.lower(staged_schema).alias("_s"),
        F.lower(staged_name).alias("_t"),
        F.col(f"`{cursor}`").cast(T.TimestampNTZType()).alias("_c"),
    )
    per_table = (
        rows.join(keyed.drop("ts_column"), ["_s", "_t"])
        .groupBy("table_schema", "table_name")
        .agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.count_if(F.col("_c") > F.col("watermark")).alias("staged_rows_past"),
            F.max("_c").alias("newest_staged_cursor"),
        )
    )
    last_load = (
        history.where(F.col("load_type") == "INCREMENTAL")
        .groupBy(F.lower("schema_name").alias("_s"), F.lower("table_name").alias("_t"))
        .agg(F.max("loaded_at").alias("last_incremental_load"))
    )
    micros = F.unix_micros(F.col("newest_staged_cursor").cast(T.TimestampType())) - F.unix_micros(
        F.col("watermark").cast(T.TimestampType())
    )
    return (
        keyed.join(per_table, ["table_schema", "table_name"], "left")
        .join(last_load, ["_s", "_t"], "left")
        .select(
            "table_schema",
            "table_name",
            "ts_column",
            "watermark",
            "last_incremental_load",
            F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
            F.coalesce("staged_rows_past", F.lit(0)).cast("bigint").alias("staged_rows_past"),
            "newest_staged_cursor",
            (micros / F.lit(3_600_000_000.0)).alias("lag_hours"),
            (F.coalesce("staged_rows_past", F.lit(0)) > 0).alias("behind"),
        )
    )


def file_watermark(file_name: Column) -> Column:
    """The watermark that an increment file's rows were exported after, zoneless; NULL when it has none.

    The file's name carries it: <table>-INC-<time>-<shard>.
    """
    name = F.substring_index(file_name, "/", -1)
    text = F.substring(F.substring_index(name, "-INC-", -1), 1, len("2024-01-01 00:00:00"))
    return F.when(F.contains(name, F.lit("-INC-")), text).try_cast(T.TimestampNTZType())


def lag_by_month(staged: DataFrame, cursor: str) -> DataFrame:
    """Per table and month of the change: staged rows, and how many arrived after their own sync window.

    A row whose cursor lies before the watermark its file was exported after changed during an earlier
    window, so the sync of that window missed it and it waited for a later batch; a strict filter at
    the file's watermark then drops it. ``late_rows`` counts those, ``tie_rows`` the rows exactly at
    the watermark (also dropped by a strict filter), and the late hours run from the change to the
    watermark. Rows without a cursor form their table's NULL month. The grouped aggregate combines
    map-side, so a month holding most of the rows is reduced before the shuffle.
    """
    cur = F.col(f"`{cursor}`").cast(T.TimestampNTZType())
    schema, table = staged_table(F.col("file_name"))
    rows = staged.select(
        schema.alias("table_schema"), table.alias("table_name"), "batch_id", cur.alias("_c"),
        file_watermark(F.col("file_name")).alias("_wm"),
    )
    cur, wm = F.col("_c"), F.col("_wm")
    late = cur < wm
    hours = (
        F.unix_micros(wm.cast(T.TimestampType())) - F.unix_micros(cur.cast(T.TimestampType()))
    ) / F.lit(3_600_000_000.0)
    return (
        rows.select(
            "table_schema",
            "table_name",
            F.trunc(F.to_date(cur), "month").alias("month"),
            "batch_id",
            late.alias("_late"),
            (cur == wm).alias("_tie"),
            F.when(late, hours).alias("_hours"),
        )
        .groupBy("table_schema", "table_name", "month")
        .agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.count_distinct("batch_id").alias("batches"),
            F.count_if("_late").alias("late_rows"),
            F.count_if("_tie").alias("tie_rows"),
            F.avg("_hours").alias("avg_late_hours"),
            F.max("_hours").alias("max_late_hours"),
        )
        .withColumn("late_share", ((F.col("late_rows") + F.col("tie_rows")) / F.col("staged_rows")).cast("double"))
    )

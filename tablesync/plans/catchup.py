"""Catching up all tables at once: copy what was never copied, merge the increments of the rest, then verify.

A sync of one table after another starts several jobs for each, which is most of the time when there are
hundreds of small tables. Here the rows of all tables lie in one frame (see ``tablesync.operators.cells``)
and one merge handles them together, keyed by table and key value.

Tables are taken in waves of a limited number of rows. A wave stages its tables' rows, writes their new
targets, adds one history row per table, and last of all the tables' new state. An interrupted run therefore
keeps its finished waves, and the next one only does the others. What is staged is strictly past a table's
watermark, so another run after a complete one finds nothing and writes nothing.

Each of these writes is one folder, in which a table's rows lie together and carry its name. Folders or files
of their own would take longer than the rows once there are many thousand small tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.types import target_ddl
from tablesync.operators.cells import CELLS, cell, conform_cells, control_rows, cursor_time, row_differences
from tablesync.operators.merge import CHANGE, latest_per_key, merge_changes
from tablesync.operators.names import SCHEMA_TABLE
from tablesync.session import new_workspace, use_utc
from tablesync.sources.store import HISTORY_SCHEMA, STATE_SCHEMA, SyncStore, state_from_control
from tablesync.sources.tables import load_table
from tablesync.sources.target import create_tables

ROWS_PER_WAVE = 200_000_000
KEYS = [*SCHEMA_TABLE, "key_value"]
_WAVE = "wave-"
_NAMES = "table_schema string, table_name string"
_STAGED = f"key_value string, cursor timestamp_ntz, cells {CELLS}, whole boolean, {_NAMES}"
_TARGET = f"key_value string, cells {CELLS}, {CHANGE} string, {_NAMES}"


def table_plans(state: DataFrame) -> DataFrame:
    """One row per table of the state: its ``columns``, ``key`` and ``cursor_column``, and how to catch up.

    ``whole`` tables were never copied and are loaded in full; of ``merged`` ones the increment is merged.
    The others stay as they are. 'N' stands for no key.
    """
    key = F.get("key_columns", F.lit(0))
    key = F.when(key != "N", key)
    merged = F.col("copy_done") & F.col("incremental") & key.isNotNull() & F.col("ts_column").isNotNull()
    return state.select(
        *SCHEMA_TABLE,
        F.filter(F.split("table_columns", ","), lambda c: c != "").alias("columns"),
        key.alias("key"),
        F.col("ts_column").alias("cursor_column"),
        F.col("last_export_date").alias("watermark"),
        (~F.col("copy_done")).alias("whole"),
        F.coalesce(merged, F.lit(False)).alias("merged"),
    )


def pending_rows(exports: DataFrame, plans: DataFrame) -> DataFrame:
    """The exported rows that a catch-up brings over, with their key and cursor.

    All rows of tables to load whole, and those past the watermark of tables to merge.
    """
    rows = conform_cells(exports.select(*SCHEMA_TABLE, "cells"), plans.where("whole or merged"))
    rows = rows.withColumn("cursor", cursor_time(cell("cursor_column"))).withColumn("key_value", cell("key"))
    past = F.col("cursor") > F.coalesce("watermark", F.lit("1970-01-01").cast("timestamp_ntz"))
    return rows.where(F.col("whole") | past).select(*KEYS, "cursor", "cells", "whole")


def plan_waves(tables: list[tuple[str, str, int]], rows_per_wave: int) -> list[list[tuple[str, str]]]:
    """(schema, table, rows) of all tables in groups of few enough rows; a larger table is a group of its own."""
    waves, size = [], 0
    for schema, table, rows in sorted(tables, key=lambda t: (t[2], t[:2])):
        if not waves or size + rows > rows_per_wave:
            waves.append([])
            size = 0
        waves[-1].append((schema, table))
        size += rows
    return waves


def current_rows(spark: SparkSession, state: DataFrame, copies: DataFrame) -> DataFrame:
    """The target rows of all tables in ``state``: ``table_schema, table_name, cells``.

    Tables that no catch-up has written yet are still the given ``copies``.
    """
    written = state.select(*SCHEMA_TABLE, "target_path")
    rows = copies.join(written.where(F.col("target_path").isNull()), SCHEMA_TABLE).select(*SCHEMA_TABLE, "cells")
    # One folder per wave of each run.
    for path in sorted({r["target_path"] for r in written.select("target_path").distinct().collect()} - {None}):
        own = written.where(F.col("target_path") == path)
        rows = rows.unionByName(spark.read.schema(_TARGET).parquet(path).join(own, SCHEMA_TABLE).select(*SCHEMA_TABLE, "cells"))
    return rows


def write_by_table(rows: DataFrame, path: str) -> None:
    """Write the rows table by table, many small tables to a file, so that readers can skip the others."""
    rows.hint("rebalance", *SCHEMA_TABLE).sortWithinPartitions(*SCHEMA_TABLE).write.parquet(path)


def _history_keys(history: DataFrame) -> DataFrame:
    """``table_schema, table_name, batch_id, _written``: the key under which a table's batch is in the history.

    Writing such a key again replaces all its rows. That is safe for a batch whose state is missing: its wave was
    interrupted, so none of the wave's tables have their state, and each gets a new row with its own wave.
    """
    single = F.concat_ws(".", *SCHEMA_TABLE, F.lpad(F.col("batch_id").cast("string"), 6, "0"))
    own = history.where(F.col("batch_key").startswith(_WAVE) | (F.col("batch_key") == single))
    return own.groupBy(*SCHEMA_TABLE, "batch_id").agg(F.min("batch_key").alias("_written"))


def _catch_up_wave(
    spark: SparkSession, store: SyncStore, state: DataFrame, rows: DataFrame, copies: DataFrame, clock: Callable[[], dt.datetime]
) -> None:
    """Stage, merge and record the tables of one wave; see the module text for the order of writes."""
    run = uuid.uuid4().hex[:12]
    stage, target = f"{store.stage}/{_WAVE}{run}", f"{store.root}/target/{_WAVE}{run}"
    write_by_table(rows, stage)
    staged = spark.read.schema(_STAGED).parquet(stage)

    merging = table_plans(state).where("merged").select(*SCHEMA_TABLE, "key")
    held = current_rows(spark, state, copies).join(merging, SCHEMA_TABLE).withColumn("key_value", cell("key"))
    delta = latest_per_key(staged.where("not whole").select(*KEYS, "cursor", "cells"), KEYS, ["cursor"])
    merged = merge_changes(held.select(*KEYS, "cells"), delta, KEYS, split=False)
    loaded = staged.where("whole").select(*KEYS, "cells", F.lit("inserted").alias(CHANGE))
    write_by_table(merged.unionByName(loaded), target)

    changes = spark.read.schema(_TARGET).parquet(target).groupBy(*SCHEMA_TABLE).agg(
        F.count_if(F.col(CHANGE) == "updated").alias("rows_updated"), F.count_if(F.col(CHANGE) == "inserted").alias("rows_inserted")
    )
    staged_tables = staged.groupBy(*SCHEMA_TABLE).agg(F.max("cursor").alias("newest"), F.first("whole").alias("whole"))
    done = state.join(staged_tables.join(changes, SCHEMA_TABLE), SCHEMA_TABLE).withColumns({
        "batch_id": F.coalesce("batch_id", F.lit(0)) + 1,
        "copy_done": F.lit(True),
        "last_export_date": F.greatest("last_export_date", "newest"),
        "target_path": F.lit(target),
        "target_parts": F.lit(None).cast("array<string>"),
        "load_type": F.when(F.col("whole"), "INITIAL").otherwise("INCREMENTAL"),
        "file_name": F.concat(F.lit(f"{stage}#"), F.concat_ws(".", *SCHEMA_TABLE)),
        "rows_total": F.col("rows_updated") + F.col("rows_inserted"),
        "errors_seen": F.lit(0),
        "loaded_at": F.lit(clock()),
        "status": F.lit("LOADED"),
    })
    done = control_rows(done.join(_history_keys(store.history(spark)), [*SCHEMA_TABLE, "batch_id"], "left"))
    store.append_history(done, F.coalesce("_written", F.lit(f"{_WAVE}{run}")))
    store.write_state(done.select(*STATE_SCHEMA.names), store.next_state_version(spark))


def catch_up(
    spark: SparkSession,
    store: SyncStore,
    exports: DataFrame,
    copies: DataFrame,
    rows_per_wave: int = ROWS_PER_WAVE,
    clock: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc),
) -> DataFrame:
    """Bring the target of every table in the state up to date with ``exports``; returns all target rows.

    Per key the newest exported row past the watermark counts. It replaces every copied row with that key,
    or is added if there is none; rows without a key are added. Nothing is deleted.
    """
    state = control_state(spark, store)
    sizes = pending_rows(exports, table_plans(state)).groupBy(*SCHEMA_TABLE).count().collect()
    for wave in plan_waves([(r["table_schema"], r["table_name"], r["count"]) for r in sizes], rows_per_wave):
        own = state.join(F.broadcast(spark.createDataFrame(wave, _NAMES)), SCHEMA_TABLE)
        own = control_rows(own.select(*STATE_SCHEMA.names))
        _catch_up_wave(spark, store, own, pending_rows(exports, table_plans(own)), copies, clock)
    return current_rows(spark, control_state(spark, store), copies)


def control_state(spark: SparkSession, store: SyncStore) -> DataFrame:
    """The current state with one row per table name."""
    return control_rows(store.state(spark).dropDuplicates(SCHEMA_TABLE))


def _create_missing_targets(spark: SparkSession, folder: str, root: str) -> None:
    """Create the schemas and tables of the state that the session's catalog lacks, with mapped column types."""
    selected = load_table(spark, folder, "sync_state").select(*SCHEMA_TABLE).distinct()
    tables = load_table(spark, folder, "catalog_tables").join(selected, SCHEMA_TABLE, "left_semi")
    ddl = target_ddl(tables, load_table(spark, folder, "catalog_columns"))
    create_tables(spark, [tuple(r) for r in ddl.orderBy(*SCHEMA_TABLE).collect()], root)


def control_store(spark: SparkSession, folder: str, label: str) -> SyncStore:
    use_utc(spark)
    store = SyncStore(new_workspace(spark, label))
    store.write_state(state_from_control(load_table(spark, folder, "sync_state")), 0)
    return store


def catch_up_target(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of every selected table's target after all tables have caught up with their exports."""
    store = control_store(spark, folder, "catch-up")
    _create_missing_targets(spark, folder, f"{store.root}/tables")
    return catch_up(spark, store, load_table(spark, folder, "table_exports"), load_table(spark, folder, "table_copies"))


def content_differences(state: DataFrame, exports: DataFrame, target: DataFrame) -> DataFrame:
    """The rows in which the tables' targets still differ from their exports; see ``row_differences``."""
    plans = table_plans(state).select(*SCHEMA_TABLE, "columns", "key")
    source = conform_cells(exports.select(*SCHEMA_TABLE, "cells"), plans)
    held = conform_cells(target, plans, tokens=False)
    return row_differences(*[side.withColumn("key_value", cell("key")) for side in (source, held)])


def verify_caught_up_tables(spark: SparkSession, folder: str) -> DataFrame:
    """What still differs between source and target, row by row, once all tables have caught up.

    Rows deleted in the source, changes at or before a watermark, and tables without incremental sync show
    up here; row counts alone would hide changes that cancel out.
    """
    store = control_store(spark, folder, "verify")
    exports = load_table(spark, folder, "table_exports")
    target = catch_up(spark, store, exports, load_table(spark, folder, "table_copies"))
    return content_differences(control_state(spark, store), exports, target)

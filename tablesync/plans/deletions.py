"""Carrying the source's deletions over to the target, which incremental syncs never do.

The latest full export of a table names all keys that the source still has. Copied rows with other keys were
deleted there. All tables are compared at once (see ``tablesync.plans.catchup``); only those that lose rows are
written anew, and what was removed stays readable in a folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.cells import cell, control_rows, null_token
from tablesync.operators.merge import CHANGE
from tablesync.operators.names import SCHEMA_TABLE
from tablesync.plans.catchup import control_state, control_store, current_rows, table_plans, write_by_table
from tablesync.sources.store import STATE_SCHEMA, SyncStore
from tablesync.sources.tables import load_table

_KEY = [*SCHEMA_TABLE, "_key"]


def primary_keys(state: DataFrame, key_usage: DataFrame) -> DataFrame:
    """``table_schema, table_name, keys``: the primary key columns that each table's column list has."""
    keys = key_usage.where(F.col("constraint_type") == "PRIMARY KEY").join(table_plans(state), SCHEMA_TABLE)
    return keys.where(F.array_contains("columns", F.col("column_name"))).groupBy(*SCHEMA_TABLE).agg(
        F.sort_array(F.collect_set("column_name")).alias("keys")
    )


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of tables with a key, with their key values in ``_key``."""
    return rows.join(keys, SCHEMA_TABLE).withColumn("_key", F.transform("keys", lambda k: null_token(cell(k)))).drop("keys")


def remove_deleted(
    spark: SparkSession, store: SyncStore, key_usage: DataFrame, exports: DataFrame, copies: DataFrame
) -> DataFrame:
    """Remove the target rows whose key the source no longer holds; returns them.

    Rows with a NULL in their key stay, and so do tables without a key or without any exported row: such a
    table wasn't exported, not emptied. A second run finds nothing to remove.
    """
    state = control_state(spark, store)
    keys = control_rows(primary_keys(state, key_usage))
    exported = with_keys(exports, keys).select(*_KEY).distinct().withColumn("_exported", F.lit(True))
    compared = exports.join(keys, SCHEMA_TABLE, "left_semi").select(*SCHEMA_TABLE).distinct()
    held = with_keys(current_rows(spark, state, copies).join(control_rows(compared), SCHEMA_TABLE, "left_semi"), keys)
    incomplete = F.exists("_key", lambda k: k.isNull())

    run = uuid.uuid4().hex[:12]
    path = f"{store.root}/removed/{run}"
    held.where(~incomplete).join(exported, _KEY, "left_anti").select(*SCHEMA_TABLE, "cells").write.parquet(path)
    removed = spark.read.parquet(path)
    changed = control_rows(removed.select(*SCHEMA_TABLE).distinct())
    if changed.isEmpty():
        return removed
    rest = held.join(changed, SCHEMA_TABLE, "left_semi").join(exported, _KEY, "left").where(incomplete | F.col("_exported"))
    target = f"{store.root}/target/removal-{run}"
    write_by_table(rest.select(*SCHEMA_TABLE, "cells", F.lit("kept").alias(CHANGE)), target)
    # A table that lost all its rows has no rows in the new target, which its state names all the same.
    done = state.join(changed, SCHEMA_TABLE, "left_semi").withColumns({
        "batch_id": F.coalesce("batch_id", F.lit(0)) + 1, "target_path": F.lit(target),
        "target_parts": F.lit(None).cast("array<string>"),
    })
    store.write_state(done.select(*STATE_SCHEMA.names), store.next_state_version(spark))
    return removed


def remove_deleted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The copied rows that were removed because the source has deleted them."""
    store = control_store(spark, folder, "deletions")
    names = ("key_usage", "table_exports", "table_copies")
    return remove_deleted(spark, store, *(load_table(spark, folder, n) for n in names))

"""Adding the columns that the source gained since the migration to the target copies.

Syncs carry only the columns that a table's state lists, so a column added later never arrives. The latest full
export shows which columns are new. Their values are looked up by key for the rows already in the target, and the
state's column list is widened, so that later syncs carry them. All tables are handled at once (see
``tablesync.plans.catchup``); those without new columns stay as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.cells import CELLS, cell, control_rows, null_token
from tablesync.operators.merge import CHANGE
from tablesync.operators.names import SCHEMA_TABLE
from tablesync.plans.catchup import control_state, control_store, current_rows, table_plans, write_by_table
from tablesync.plans.deletions import primary_keys, with_keys
from tablesync.sources.store import STATE_SCHEMA, SyncStore
from tablesync.sources.tables import load_table

_KEY = [*SCHEMA_TABLE, "_key"]


def new_columns(state: DataFrame, exports: DataFrame) -> DataFrame:
    """``table_schema, table_name, cursor_column, added``: the exported columns that a copied table's state lacks."""
    copied = table_plans(state.where("copy_done")).select(*SCHEMA_TABLE, "columns", "cursor_column")
    layouts = exports.select(*SCHEMA_TABLE, F.col("cells.name").alias("names")).distinct().join(copied, SCHEMA_TABLE)
    names = layouts.select(*SCHEMA_TABLE, "cursor_column", F.explode(F.array_except("names", "columns")).alias("name"))
    return names.groupBy(*SCHEMA_TABLE, "cursor_column").agg(F.sort_array(F.collect_set("name")).alias("added"))


def newest_values(exports: DataFrame, added: DataFrame, keys: DataFrame) -> DataFrame:
    """Per table and key a map ``_values`` from each new column to its value in the newest exported row.

    Among rows of one time the greatest value counts. Rows with a NULL in their key match nothing.
    """
    rows = with_keys(exports.select(*SCHEMA_TABLE, "cells").join(added, SCHEMA_TABLE), keys)
    rows = rows.where(~F.exists("_key", lambda k: k.isNull()))
    values = rows.select(*_KEY, null_token(cell("cursor_column")).alias("time"), "cells", F.explode("added").alias("name"))
    newest = values.groupBy(*_KEY, "name").agg(F.max(F.struct("time", null_token(cell("name")).alias("value"))).alias("newest"))
    return newest.groupBy(*_KEY).agg(F.map_from_entries(F.collect_list(F.struct("name", "newest.value"))).alias("_values"))


def add_columns(
    spark: SparkSession, store: SyncStore, key_usage: DataFrame, exports: DataFrame, copies: DataFrame
) -> DataFrame:
    """Widen the targets of all tables that gained columns; returns their rows.

    A row without a counterpart in the export, or of a table without a key, has NULL in the new columns. Values
    of columns that the target already had don't change. A second run finds no new column and returns no row.
    """
    state = control_state(spark, store)
    added = control_rows(new_columns(state, exports))
    keys = control_rows(primary_keys(state, key_usage))
    held = current_rows(spark, state, copies).join(added.select(*SCHEMA_TABLE, "added"), SCHEMA_TABLE)
    if added.isEmpty():
        return held.select(*SCHEMA_TABLE, "cells")
    keyed = held.join(keys, SCHEMA_TABLE, "left").withColumn("_key", F.transform("keys", lambda k: null_token(cell(k))))
    filled = F.transform("added", lambda c: F.struct(c.alias("name"), F.get(F.map_values(
        F.map_filter("_values", lambda name, _: name == c)), F.lit(0)).alias("value")))
    widened = keyed.join(newest_values(exports, added, keys), _KEY, "left").select(
        *SCHEMA_TABLE, F.concat("cells", filled).cast(CELLS).alias("cells"), F.lit("widened").alias(CHANGE)
    )
    target = f"{store.root}/target/columns-{uuid.uuid4().hex[:12]}"
    write_by_table(widened, target)
    done = state.join(added.select(*SCHEMA_TABLE, "added"), SCHEMA_TABLE).withColumns({
        "batch_id": F.coalesce("batch_id", F.lit(0)) + 1, "target_path": F.lit(target),
        "target_parts": F.lit(None).cast("array<string>"),
        "table_columns": F.concat_ws(",", F.when(F.col("table_columns") != "", F.col("table_columns")), "added"),
    })
    done = control_rows(done.select(*STATE_SCHEMA.names))
    store.write_state(done, store.next_state_version(spark))
    return current_rows(spark, done, copies)


def add_new_source_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of every copied table that gained columns in the source, with these columns filled."""
    store = control_store(spark, folder, "new-columns")
    names = ("key_usage", "table_exports", "table_copies")
    return add_columns(spark, store, *(load_table(spark, folder, n) for n in names))

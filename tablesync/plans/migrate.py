"""Initial migration: select tables, build the manifest, export, load, log history, set watermarks.

The manifest and the per-table results are control data, one row per table, and are handled on the
driver; each table's export and load is a Spark job over that table's data. Tables are copied one
after another; ``parallelism`` submits several tables' jobs at once from a thread pool.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators import catalog as cat
from tablesync.operators.conform import conform_columns, manifest_columns, null_tokens
from tablesync.operators.load import load_metrics
from tablesync.operators.names import TID
from tablesync.sources.stage import export_full
from tablesync.sources.store import STATE_SCHEMA, SyncStore
from tablesync.sources.published import publish
from tablesync.sources.target import write_version

Clock = Callable[[], dt.datetime]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def load_snapshot(
    spark: SparkSession,
    store: SyncStore,
    staged_path: str,
    state: dict,
    target_schema: T.StructType | None,
    batch_id: int = 0,
    clock: Clock = _now,
) -> tuple[str, DataFrame, DataFrame]:
    """Bulk-load a staged snapshot into a new target version through the manifest projection.

    Columns follow the manifest order and keep the target's types, and the texts 'NULL' and 'null'
    become NULL. A value that cannot be cast to its target type fails the load (ANSI casts).
    Returns ``(target folder, per-file metrics, history rows)``.
    """
    staged = spark.read.parquet(staged_path)
    columns = manifest_columns(state["table_columns"]) if state.get("table_columns") else staged.columns
    per_file = load_metrics(staged, target_schema or staged.schema, F.col("_metadata.file_name")).persist()
    rows = null_tokens(conform_columns(staged, columns, None, target_schema))
    target_path = write_version(rows, store.target_root(state["table_schema"], state["table_name"]), batch_id)
    history = per_file.select(
        F.lit(state.get("table_catalog")).cast("string").alias("table_catalog"),
        F.lit(state["table_schema"]).alias("table_schema"),
        F.lit(state["table_name"]).alias("table_name"),
        F.lit("INITIAL").alias("load_type"),
        F.concat(F.lit(staged_path + "/"), F.col("file_name")).alias("file_name"),
        F.col("rows_parsed").alias("rows_total"),
        F.lit(None).cast("bigint").alias("rows_updated"),
        F.col("rows_loaded").alias("rows_inserted"),
        F.col("errors_seen"),
        F.lit(clock()).cast("timestamp").alias("loaded_at"),
        F.when(F.col("errors_seen") > 0, "PARTIALLY_LOADED").otherwise("LOADED").alias("status"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
    )
    store.append_history(history, f"{state['table_schema']}.{state['table_name']}.{batch_id:06d}")
    return target_path, per_file, history


def copy_table(
    spark: SparkSession,
    store: SyncStore,
    state: dict,
    source: DataFrame,
    clock: Clock = _now,
) -> dict:
    """Export, load and log one table; returns its new state row (copied, watermark set)."""
    schema, table, batch_id = state["table_schema"], state["table_name"], int(state["batch_id"] or 0)
    staged_path = export_full(source, store.stage, schema, table, batch_id)
    target_path, per_file, _ = load_snapshot(spark, store, staged_path, state, source.schema, batch_id, clock)
    per_file.unpersist()
    new = dict(state)
    ts = state.get("ts_column")
    if ts:
        top = spark.read.parquet(target_path).agg(F.max(F.col(f"`{ts}`")).cast(T.TimestampNTZType())).first()[0]
        if top is not None:
            old = new.get("last_export_date")
            new["last_export_date"] = max(old, top) if old else top
    new.update(copy_done=True, target_path=target_path, target_parts=None)
    return new


def migrate(
    spark: SparkSession,
    store: SyncStore,
    catalog_tables: DataFrame,
    catalog_columns: DataFrame,
    key_usage: DataFrame,
    selection: DataFrame,
    sources: Callable[[str, str], DataFrame | None],
    refresh: bool = False,
    parallelism: int = 1,
    clock: Clock = _now,
) -> DataFrame:
    """Initial migration of the selected tables; returns the state of the selected tables.

    Tables already copied in the store's state are skipped unless ``refresh``; a table with no source
    to read is left pending. Each table is published in the session's catalog and its state written as
    soon as it is loaded, so a rerun after an interruption copies only the tables that are missing. A
    refresh continues the numbers of the table's earlier loads, whose history rows stay, and a table keeps its
    earlier target and watermark until its new copy is complete.
    """
    chosen = cat.select_tables(catalog_tables, selection).select(*TID)
    manifest = cat.build_manifest(catalog_tables, catalog_columns, key_usage).join(chosen, TID, "left_semi")
    earlier = store.state(spark).select(*TID, "batch_id")
    manifest = manifest.join(earlier.withColumn("_known", F.lit(True)), TID, "left")
    if not refresh:
        manifest = manifest.where(F.col("_known").isNull())
    fresh = manifest.select(
        *TID, "table_columns", "export_type", "copy_done", "last_export_date", "ts_column", "key_columns",
        "incremental", F.coalesce(F.col("batch_id") + 1, F.lit(0)).cast("bigint").alias("batch_id"),
        F.lit(None).cast("string").alias("target_path"),
        F.lit(None).cast("array<string>").alias("target_parts"),
        F.lit(None).cast(STATE_SCHEMA["streams"].dataType).alias("streams"),
        "_known",
    ).persist()
    version = store.next_state_version(spark)
    store.write_state(fresh.where(F.col("_known").isNull()), version)

    planned = {tuple(r[c] for c in TID): r.asDict() for r in fresh.collect()}
    fresh.unpersist()
    todo = [
        planned.get(tuple(r[c] for c in TID), r.asDict())
        for r in store.state(spark).join(chosen, TID, "left_semi").orderBy(*TID).collect()
        if refresh or not r["copy_done"]
    ]
    jobs = [(s, sources(s["table_schema"], s["table_name"])) for s in todo]
    jobs = [(s, src) for s, src in jobs if src is not None]

    def run(job: tuple[dict, DataFrame]) -> None:
        state, source = job
        done = copy_table(spark, store, state, source, clock)
        columns = spark.read.parquet(done["target_path"]).schema
        publish(spark, store.root, done["table_schema"], done["table_name"], [done["target_path"]], columns)
        row = tuple(done.get(f.name) for f in STATE_SCHEMA.fields)
        store.write_state(spark.createDataFrame([row], STATE_SCHEMA), version + 1)

    if parallelism > 1:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(run, jobs))
    else:
        for job in jobs:
            run(job)
    return store.state(spark).join(chosen, TID, "left_semi")


def resumable_tables(sync_state: DataFrame, catalog_tables: DataFrame) -> DataFrame:
    """``table_schema, table_name`` a rerun copies: every state row uncopied, an undeleted base table."""
    uncopied = (
        sync_state.groupBy("table_schema", "table_name")
        .agg(F.bool_and(F.col("copy_done") == "N").alias("_all_n"))
        .where("_all_n")
        .select("table_schema", "table_name")
    )
    base = catalog_tables.where(
        (F.col("table_type") == "BASE TABLE") & ~F.coalesce(F.col("deleted"), F.lit(False))
    ).select("table_schema", "table_name").distinct()
    return uncopied.join(base, ["table_schema", "table_name"], "left_semi")

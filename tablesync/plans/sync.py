"""Incremental sync: one stateful cycle per table, all pending tables, or a replay of staged batches.

A cycle reads the table's watermark from the state, stages the rows past it as one batch, reduces the
batch to the newest row per key, upserts it into the current target version, writes the buckets it
changes as a new version, appends one history row, advances the watermark and switches the table's published
name, if it has one. Writes follow the store's order (stage, target, history, state), so a rerun after success finds nothing past the new watermark and changes nothing,
and a rerun after a failure redoes the same batch into folders of its own.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators.conform import null_tokens
from tablesync.operators.merge import CHANGE, align_to, any_null, latest_per_key, merge_changes
from tablesync.operators.quality import split_unplaceable
from tablesync.operators.sizing import broadcast_if_small
from tablesync.operators.versions import lost_changes
from tablesync.sources.buckets import ROWS_PER_BUCKET, merge_into_buckets, read_target
from tablesync.sources.published import publish, published_root
from tablesync.sources.stage import export_incremental
from tablesync.sources.store import HISTORY_SCHEMA, STATE_SCHEMA, SyncStore
from tablesync.sources.target import write_version

EPOCH = dt.datetime(1970, 1, 1)
# Above this many staged batches the replay joins its per-batch table without broadcasting it.
MAX_BROADCAST_BATCHES = 1_000_000
LINEAGE = ("batch_id", "file_name")


@dataclass(frozen=True)
class SyncResult:
    schema: str
    table: str
    batch_id: int | None
    staged_path: str | None
    target_parts: tuple[str, ...]
    rows_inserted: int
    rows_updated: int
    watermark: dt.datetime | None


def prepare_delta(staged: DataFrame, target_schema: T.StructType, keys: Sequence[str], ts_column: str) -> DataFrame:
    """Staged rows as a mergeable delta: null tokens made NULL, newest row per key, target columns.

    Versions of a key are ranked by cursor, then by staged batch and file when the stage carries them.
    """
    order = [ts_column] + [c for c in LINEAGE if c in staged.columns]
    return align_to(latest_per_key(null_tokens(staged), keys, order), target_schema)


def state_row(store: SyncStore, spark: SparkSession, schema: str, table: str) -> dict | None:
    """The table's current state row (a single control row read on the driver), or None."""
    return store.table_state(spark, schema, table)


def seed_state(spark: SparkSession, store: SyncStore, state: DataFrame, targets: dict[tuple[str, str], str]) -> None:
    """Start a store from a typed state, pointing the named tables at their current target folders."""
    cond = F.lit(None).cast("string")
    for (schema, table), path in targets.items():
        cond = F.when(
            (F.lower("table_schema") == schema.lower()) & (F.lower("table_name") == table.lower()), F.lit(path)
        ).otherwise(cond)
    store.write_state(state.withColumn("target_path", F.coalesce(F.col("target_path"), cond)), 0)


def record_version(spark: SparkSession, store: SyncStore, row: dict, changes: dict, columns: T.StructType) -> None:
    """Write the table's new state row, then switch its published name to the version that it names."""
    values = dict(row) | changes
    store.write_state(_one_row(spark, values, STATE_SCHEMA), int(row["state_version"]) + 1)
    switch_published(spark, store, values, columns)


def switch_published(spark: SparkSession, store: SyncStore, row: dict, columns: T.StructType) -> None:
    """Let the name of a published table give its current version. Names of other stores stay as they are."""
    if published_root(spark, row["table_schema"], row["table_name"]) == store.root:
        parts = row["target_parts"] or [row["target_path"]]
        publish(spark, store.root, row["table_schema"], row["table_name"], parts, columns)


def _one_row(spark: SparkSession, values: dict, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([tuple(values.get(f.name) for f in schema.fields)], schema)


def sync_table(
    spark: SparkSession,
    store: SyncStore,
    source: DataFrame,
    schema: str,
    table: str,
    clock: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc),
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> SyncResult:
    """One incremental cycle for one table; see the module text."""
    row = state_row(store, spark, schema, table)
    if row is None or not row["key_columns"] or not row["ts_column"] or not row["target_path"]:
        return SyncResult(schema, table, None, None, (), 0, 0, None if row is None else row["last_export_date"])
    keys, ts = list(row["key_columns"]), row["ts_column"]
    watermark = row["last_export_date"] or EPOCH
    batch_id = int(row["batch_id"] or 0) + 1
    staged_path, staged = export_incremental(source, ts, watermark, store.stage, schema, table)
    if staged_path is None:
        # An earlier sync may have stopped between its state and the published name.
        switch_published(spark, store, row, read_target(spark, row).schema)
        parts = row["target_parts"] or [row["target_path"]]
        return SyncResult(schema, table, None, None, tuple(parts), 0, 0, watermark)

    columns = read_target(spark, row).schema
    delta = prepare_delta(spark.read.parquet(staged_path), columns, keys, ts)
    merged = merge_into_buckets(
        spark, row, delta, keys, store.target_root(schema, table), batch_id, rows_per_bucket=rows_per_bucket
    )
    counts = merged.counts

    history = _one_row(
        spark,
        {
            "table_catalog": row["table_catalog"],
            "table_schema": row["table_schema"],
            "table_name": row["table_name"],
            "load_type": "INCREMENTAL",
            "file_name": staged_path,
            "rows_total": counts["rows_total"],
            "rows_updated": counts["rows_updated"],
            "rows_inserted": counts["rows_inserted"],
            "errors_seen": 0,
            "loaded_at": clock(),
            "status": "LOADED",
            "batch_id": batch_id,
        },
        HISTORY_SCHEMA,
    )
    store.append_history(history, f"{row['table_schema']}.{row['table_name']}.{batch_id:06d}")

    new_wm = max(watermark, staged["max_cursor"]) if staged["max_cursor"] else watermark
    changes = {
        "last_export_date": new_wm, "copy_done": True, "batch_id": batch_id,
        "target_path": merged.path, "target_parts": merged.parts,
    }
    record_version(spark, store, row, changes, columns)
    return SyncResult(
        schema, table, batch_id, staged_path, tuple(merged.parts), counts["rows_inserted"], counts["rows_updated"], new_wm
    )


def sync_placeable(
    spark: SparkSession, store: SyncStore, staged: DataFrame, schema: str, table: str, key: str, ts_column: str
) -> tuple[SyncResult, str]:
    """Set aside the staged rows without a key or a cursor, with the reason, and sync all others.

    Returns the sync's result and the folder of the rows set aside.
    """
    good, bad = split_unplaceable(staged, key, ts_column)
    path = f"{store.quarantine_path(schema, table)}/{uuid.uuid4().hex}"
    bad.write.parquet(path)
    return sync_table(spark, store, good, schema, table), path


def repair_lost_changes(
    spark: SparkSession, store: SyncStore, staged: DataFrame, schema: str, table: str
) -> DataFrame:
    """Merge the newest staged version of every key that the target lacks or holds only in older ones.

    Strict watermarks lose late rows and ties for good; this brings them back, whatever the watermark,
    and leaves it where it is. Returns the merged rows with ``target_time``, the target's greatest cursor
    before. A second repair finds nothing.
    """
    row = state_row(store, spark, schema, table)
    keys, ts = list(row["key_columns"]), row["ts_column"]
    before = read_target(spark, row)
    batch_id = int(row["batch_id"] or 0) + 1
    path = f"{store.root}/repairs/{schema}/{table}/{uuid.uuid4().hex}"
    lost_changes(before, staged, keys[0], [ts, *(c for c in LINEAGE if c in staged.columns)]).write.parquet(path)
    lost = spark.read.parquet(path)
    if not lost.isEmpty():
        delta = align_to(null_tokens(lost), before.schema)
        merged = merge_into_buckets(spark, row, delta, keys, store.target_root(schema, table), batch_id)
        changes = {"batch_id": batch_id, "target_path": merged.path, "target_parts": merged.parts}
        record_version(spark, store, row, changes, before.schema)
    return lost


def sync_pending(
    spark: SparkSession,
    store: SyncStore,
    sources: Callable[[str, str], DataFrame | None],
    parallelism: int = 8,
) -> list[SyncResult]:
    """One cycle for every copied, incremental table of the state that has a source to read.

    The pending list is control data (one row per table); each table's cycle is its own set of jobs. The
    cycles of ``parallelism`` tables run at the same time, each in a scheduler pool of its own, so that with
    ``spark.scheduler.mode`` FAIR a large table doesn't hold up the small ones. A table that fails leaves the
    others synced; the errors are raised together at the end.
    """
    pending = (
        store.state(spark)
        .where(F.col("copy_done") & F.col("incremental"))
        .select("table_schema", "table_name")
        .orderBy("table_schema", "table_name")
        .collect()
    )
    named = [(r["table_schema"], r["table_name"]) for r in pending]
    jobs = [(source, *name) for name in named if (source := sources(*name)) is not None]

    def run(job: tuple[DataFrame, str, str]) -> SyncResult | Exception:
        source, schema, table = job
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", f"{schema}.{table}")
        try:
            return sync_table(spark, store, source, schema, table)
        except Exception as error:
            error.add_note(f"while syncing {schema}.{table}")
            return error

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, jobs))
    if errors := [r for r in results if isinstance(r, Exception)]:
        raise ExceptionGroup(f"{len(errors)} of {len(results)} tables failed to sync", errors)
    return results


def replay_batches(
    spark: SparkSession,
    store: SyncStore,
    staged: DataFrame,
    target: DataFrame,
    schema: str,
    table: str,
    watermark: dt.datetime,
    keys: Sequence[str],
    ts_column: str,
    batch_column: str = "batch_id",
    clock: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc),
) -> DataFrame:
    """Apply staged batches one after another, each past the watermark the previous one left.

    This is what repeated manual syncs produce, computed in one pass instead of one merge per batch:

    * the watermark before batch k is the greatest of the start watermark and every cursor of the
      batches before it, a running maximum over the small per-batch table;
    * a row of batch k is applied when its cursor is past that watermark;
    * a key's final row is its applied row from the latest batch (no recency test between batches),
      then the newest cursor, then the greatest file name;
    * one merge of those rows into the target gives the final version.

    One history row per non-empty batch and one state version per batch are recorded, with the counts
    each sync would have logged. They continue the table's stored state, if there is one: its names and
    column list, its batch numbers and its versions. Returns the final target.
    """
    known = state_row(store, spark, schema, table) or {
        "table_schema": schema, "table_name": table, "export_type": "parquet", "batch_id": None, "state_version": -1
    }
    schema, table = known["table_schema"], known["table_name"]
    last_batch = int(known["batch_id"] or 0)
    ntz = T.TimestampNTZType()
    wm_text = F.lit(watermark.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(ntz)
    per_batch = staged.groupBy(batch_column).agg(F.max(F.col(ts_column)).cast(ntz).alias("_bmax"))
    earlier = Window.orderBy(batch_column).rowsBetween(Window.unboundedPreceding, -1)
    per_batch = per_batch.withColumn("_before", F.greatest(wm_text, F.max("_bmax").over(earlier)))
    per_batch = per_batch.withColumn("_after", F.greatest(F.col("_before"), F.col("_bmax"))).persist()
    # One row per staged batch. Joined on the batch alone, a shuffle would put each batch in one task,
    # so the table is broadcast once its row count is known to be small.
    limits = broadcast_if_small(per_batch.select(batch_column, "_before"), MAX_BROADCAST_BATCHES)
    applied = staged.join(limits, batch_column, "inner").where(
        F.col(ts_column).cast(ntz) > F.col("_before")
    ).drop("_before")
    # The merge and the counts below read these rows several times.
    applied = null_tokens(applied).persist(StorageLevel.MEMORY_AND_DISK)

    # The counts come first and read the applied rows in one place. So those are found once and kept; parts of one job
    # that read them at the same time would each find them anew.
    key_cols = [F.col(k) for k in keys]
    touched = applied.groupBy(batch_column, *key_cols).agg(F.count(F.lit(1)).alias("_rows"))
    copies = (
        target.where(~any_null(keys)).groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_copies"))
    )
    first = F.min(batch_column).over(Window.partitionBy(*key_cols))
    per_key = touched.withColumn("_first", first).join(copies, list(keys), "left")
    in_target, again = F.col("_copies").isNotNull(), F.col(batch_column) > F.col("_first")
    upd = F.when(any_null(keys), 0).when(in_target, F.col("_copies")).when(again, 1).otherwise(0)
    ins = F.when(any_null(keys), F.col("_rows")).when(in_target | again, 0).otherwise(1)
    counts = per_key.groupBy(batch_column).agg(
        F.sum(upd).cast("bigint").alias("_upd"), F.sum(ins).cast("bigint").alias("_ins")
    )
    batches = (
        per_batch.join(counts, batch_column)
        .where((F.col("_ins") + F.col("_upd")) > 0)
        .withColumn("_number", F.row_number().over(Window.orderBy(batch_column)))
    )
    batches = batches.persist()
    count = batches.count()

    order = [batch_column, ts_column] + [c for c in ("file_name",) if c in applied.columns]
    # The merge reads these rows more than once, and would reduce all applied rows to them each time.
    final_delta = align_to(latest_per_key(applied, keys, order), target.schema).persist(StorageLevel.MEMORY_AND_DISK)
    final_delta.count()  # for the same reason as above
    result = merge_changes(target, final_delta, keys).drop(CHANGE)
    final_path = write_version(result, store.target_root(schema, table), last_batch + count)
    final_delta.unpersist()

    loaded_at = F.lit(clock()).cast("timestamp")
    number = F.col("_number") + last_batch
    history = batches.select(
        F.lit(known.get("table_catalog")).cast("string").alias("table_catalog"),
        F.lit(schema).alias("table_schema"),
        F.lit(table).alias("table_name"),
        F.lit("INCREMENTAL").alias("load_type"),
        F.concat(F.lit(f"{store.stage}/{schema}/{table}/batch-"), F.col(batch_column).cast("string")).alias("file_name"),
        (F.col("_ins") + F.col("_upd")).alias("rows_total"),
        F.col("_upd").alias("rows_updated"),
        F.col("_ins").alias("rows_inserted"),
        F.lit(0).cast("bigint").alias("errors_seen"),
        loaded_at.alias("loaded_at"),
        F.lit("LOADED").alias("status"),
        number.cast("bigint").alias("batch_id"),
    )
    store.append_history(
        history, F.concat(F.lit(f"{schema}.{table}."), F.lpad(F.col("batch_id").cast("string"), 6, "0"))
    )
    kept = spark.createDataFrame([tuple(known.get(f.name) for f in STATE_SCHEMA.fields)], STATE_SCHEMA)
    changed = {
        "copy_done": F.lit(True),
        "last_export_date": F.col("_after"),
        "ts_column": F.lit(ts_column),
        "key_columns": F.array(*[F.lit(k) for k in keys]),
        "incremental": F.lit(True),
        "batch_id": number.cast("bigint"),
        "target_path": F.lit(final_path),
        "target_parts": F.lit(None).cast("array<string>"),
    }
    columns = [changed.get(f.name, F.col(f"_kept.{f.name}")).alias(f.name) for f in STATE_SCHEMA.fields]
    one = kept.select(F.lit(True).alias("_one"), F.struct("*").alias("_kept"))
    state = batches.withColumn("_one", F.lit(True)).join(F.broadcast(one), "_one").select("_number", *columns)
    store.write_state(state, F.col("_number") + int(known["state_version"]))
    switch_published(spark, store, known | {"target_path": final_path, "target_parts": None}, target.schema)
    applied.unpersist()
    batches.unpersist()
    per_batch.unpersist()
    return spark.read.parquet(final_path)

"""Merging staged increments into the target as a stream.

The stage folder is read as a file stream, so each staged file is taken exactly once: the stream's
checkpoint records which files were committed. Every micro-batch is merged with ``foreachBatch``:

* rows without a cursor, or not past the watermark the stream started from, are ignored;
* the micro-batch is reduced to the newest row per key (cursor, then staged batch, then file);
* a target row is replaced only by a version that is not older than its own, so the final target does
  not depend on how files are grouped into micro-batches or in which order they arrive. For that the
  stream's target versions carry the staged batch and file of each row's version in two extra columns;
  ``stream_target`` drops them.

A micro-batch can be replayed after a failure with the same id. The state records the last micro-batch
of each stream, known by its checkpoint, and is written last: a replay of a micro-batch it records is
skipped, and any other one repeats the same target version and history row, numbered after the table's
last batch of any kind. So a restart never applies a staged row twice, and batch syncs and other streams
in between never make a stream skip rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablesync.operators.conform import null_tokens
from tablesync.operators.merge import CHANGE, align_to, any_null, latest_per_key, without_key
from tablesync.operators.state import filter_since
from tablesync.plans.sync import record_version, state_row
from tablesync.sources.buckets import merge_into_buckets, read_target
from tablesync.sources.store import HISTORY_SCHEMA, SyncStore

VERSION_BATCH = "_version_batch_id"
VERSION_FILE = "_version_file_name"
#: Rows that no stream has written have NULL here and count as older than any staged row.
VERSION_COLUMNS = T.StructType([T.StructField(VERSION_BATCH, T.LongType()), T.StructField(VERSION_FILE, T.StringType())])

#: The least rows for which a part of the newest changes is worth a file of its own.
ROWS_PER_PARTITION = 10_000


def stream_target(target: DataFrame) -> DataFrame:
    """The target rows without the stream's version columns."""
    return target.drop(VERSION_BATCH, VERSION_FILE)


def merge_micro_batch(
    batch: DataFrame,
    epoch_id: int,
    store: SyncStore,
    schema: str,
    table: str,
    keys: Sequence[str],
    ts_column: str,
    clock: Callable[[], dt.datetime],
    stream: str,
    fail_after_target: Callable[[int], bool] | None = None,
) -> None:
    """Merge one micro-batch of ``stream``; safe to call again with the same ``epoch_id``."""
    spark = batch.sparkSession
    row = state_row(store, spark, schema, table)
    if row is None:
        raise ValueError(f"no sync state for {schema}.{table}")
    epochs = {s["stream"]: s["epoch"] for s in row["streams"] or []}
    if epochs.get(stream, -1) >= epoch_id or batch.isEmpty():
        return
    batch_id = int(row["batch_id"] or 0) + 1
    staged = null_tokens(batch)
    order = [ts_column] + [c for c in ("batch_id", "file_name") if c in staged.columns]
    columns = stream_target(read_target(spark, row)).schema

    def as_changes(rows: DataFrame) -> DataFrame:
        lineage = rows.select("*", *[
            (F.col(c) if c in staged.columns else F.lit(None)).cast(VERSION_COLUMNS[v].dataType).alias(v)
            for c, v in (("batch_id", VERSION_BATCH), ("file_name", VERSION_FILE))
        ])
        return align_to(lineage, T.StructType(columns.fields + VERSION_COLUMNS.fields))

    # The merge reads the changes several times, and would read and reduce the whole micro-batch each time. Kept apart
    # from the rows without a key, the newest rows stay partitioned by key for the merge's join.
    newest = as_changes(latest_per_key(staged, keys, order)).where(~any_null(keys)).persist(StorageLevel.DISK_ONLY)
    unkeyed = as_changes(staged.where(any_null(keys))).persist(StorageLevel.DISK_ONLY)
    # A small micro-batch is joined in fewer partitions, as each of them writes a file.
    partitions = newest.count() // ROWS_PER_PARTITION + 1
    few = partitions < int(spark.conf.get("spark.sql.shuffle.partitions"))
    delta = (newest.coalesce(partitions) if few else newest).unionByName(without_key(unkeyed, keys))
    newest_cursor = F.max(F.when(F.col(CHANGE) != "kept", F.col(ts_column))).cast(T.TimestampNTZType()).alias("max_cursor")
    merged = merge_into_buckets(
        spark, row, delta, keys, store.target_root(schema, table), batch_id,
        newer_only=[ts_column, VERSION_BATCH, VERSION_FILE], metrics=[newest_cursor], columns=VERSION_COLUMNS,
    )
    newest.unpersist()
    unkeyed.unpersist()
    counts = merged.counts
    if fail_after_target is not None and fail_after_target(epoch_id):
        raise RuntimeError(f"stopped after writing the target of micro-batch {epoch_id}")

    history = spark.createDataFrame(
        [
            (
                row["table_catalog"], row["table_schema"], row["table_name"], "INCREMENTAL",
                f"{store.stage}/{schema}/{table}#micro-batch-{epoch_id}",
                counts["rows_total"], counts["rows_updated"], counts["rows_inserted"], 0, clock(), "LOADED", batch_id,
            )
        ],
        HISTORY_SCHEMA,
    )
    store.append_history(history, f"{row['table_schema']}.{row['table_name']}.{batch_id:06d}")

    old = row["last_export_date"]
    new = counts["max_cursor"]
    changes = {
        "last_export_date": max(old, new) if old and new else (old or new),
        "copy_done": True,
        "batch_id": batch_id,
        "target_path": merged.path,
        "target_parts": merged.parts,
        "streams": sorted((epochs | {stream: epoch_id}).items()),
    }
    record_version(spark, store, row, changes, columns)


def sync_stream(
    spark: SparkSession,
    store: SyncStore,
    stage_path: str,
    staged_schema: T.StructType,
    schema: str,
    table: str,
    keys: Sequence[str],
    ts_column: str,
    start_watermark: dt.datetime,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    clock: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc),
    fail_after_target: Callable[[int], bool] | None = None,
) -> StreamingQuery:
    """Start the stream over ``stage_path``; see the module text.

    With ``available_now`` the query processes every file present and stops; otherwise it keeps
    watching the stage. The caller owns the returned query.
    """
    reader = spark.readStream.schema(staged_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = filter_since(reader.option("recursiveFileLookup", "true").parquet(stage_path), ts_column, start_watermark)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        merge_micro_batch(batch, epoch_id, store, schema, table, keys, ts_column, clock, checkpoint, fail_after_target)

    writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()

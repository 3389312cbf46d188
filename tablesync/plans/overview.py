"""Jobs that follow one table through its migration: its versions, loads, waits and lost changes.

The ``*_SQL`` constants state the same results in plain SQL over the same tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.timestamps import normalize_timestamp
from tablesync.operators import history, reconcile, versions
from tablesync.operators.names import is_base_table
from tablesync.plans.ledger import BASE_COLUMNS, CURSOR, KEY, REPLAY_INCREMENTS_IN_ORDER_SQL, SCHEMA, TABLE
from tablesync.plans.logs import count_sql, time_sql
from tablesync.plans.reconcile import RECONCILE_COLUMNS_SQL, RECONCILE_LOADED_COUNTS_SQL
from tablesync.plans.sync import repair_lost_changes as repair, replay_batches, seed_state
from tablesync.operators.state import stored_watermark
from tablesync.session import new_workspace, use_utc
from tablesync.sources.store import SyncStore, state_from_control
from tablesync.sources.tables import load_table
from tablesync.sources.target import write_clustered


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [load_table(spark, folder, n) for n in names]


def entry_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each ledger entry with the period it was valid for."""
    base, staged = _t(spark, folder, "base_rows", "staged_changes")
    return versions.version_history(base, staged, KEY, CURSOR)


_COLUMNS = ", ".join(BASE_COLUMNS)
ENTRY_VERSION_HISTORY_SQL = f"""
WITH v AS (
  SELECT DISTINCT * FROM (SELECT {_COLUMNS} FROM base_rows UNION ALL SELECT {_COLUMNS} FROM staged_changes)
  WHERE entry_id IS NOT NULL AND updated_at IS NOT NULL
), p AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY entry_id ORDER BY updated_at) AS valid_to
  FROM (SELECT DISTINCT entry_id, updated_at FROM v)
)
SELECT v.*, valid_to, valid_to IS NULL AS is_current FROM v JOIN p USING (entry_id, updated_at)
"""


def repair_lost_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger changes that syncs in batch order lose for good; they are merged into the target."""
    control, base, staged = _t(spark, folder, "sync_state", "base_rows", "staged_changes")
    store = SyncStore(new_workspace(spark, "repair"))
    seed_state(spark, store, state_from_control(control), {(SCHEMA, TABLE): f"{folder.rstrip('/')}/base_rows.parquet"})
    replay_batches(spark, store, staged, base, SCHEMA, TABLE, stored_watermark(control, SCHEMA, TABLE), [KEY], CURSOR)
    lost = repair(spark, store, staged, SCHEMA, TABLE)
    return lost.select(KEY, F.col("target_time").alias("target_updated_at"), CURSOR, "batch_id", "file_name")


REPAIR_LOST_CHANGES_SQL = f"""
WITH t AS (SELECT entry_id, max(updated_at) AS target_updated_at FROM ({REPLAY_INCREMENTS_IN_ORDER_SQL}) GROUP BY entry_id),
n AS (
  SELECT DISTINCT entry_id, updated_at, batch_id, file_name FROM staged_changes
  WHERE entry_id IS NOT NULL AND updated_at IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY entry_id ORDER BY updated_at DESC, batch_id DESC, file_name DESC) = 1
)
SELECT n.entry_id, target_updated_at, updated_at, batch_id, file_name FROM n LEFT JOIN t ON n.entry_id = t.entry_id
WHERE target_updated_at IS NULL OR updated_at > target_updated_at
"""


def table_load_timeline(spark: SparkSession, folder: str, schema: str = SCHEMA, table: str = TABLE) -> DataFrame:
    """One table's loads in order of time, with the rows the target should have after each."""
    return history.load_timeline(*_t(spark, folder, "sync_history", "ledger_loads"), schema, table)


_OF_TABLE = f"lower(schema_name) = '{SCHEMA}' AND lower(table_name) = '{TABLE}'"
TABLE_LOAD_TIMELINE_SQL = f"""
WITH l AS (
  SELECT DISTINCT * FROM sync_history WHERE load_type = 'INITIAL' AND {_OF_TABLE}
  UNION ALL SELECT DISTINCT * FROM ledger_loads WHERE load_type = 'INCREMENTAL' AND {_OF_TABLE}
), r AS (
  SELECT load_type, regexp_replace(file_name, ',+$', '') AS file_name, {time_sql('loaded_at')} AS loaded_at,
         coalesce({count_sql('no_of_insert')}, 0) AS rows_inserted, coalesce({count_sql('no_of_updates')}, 0) AS rows_updated
  FROM l
)
SELECT *, CAST(sum(rows_inserted) OVER (ORDER BY loaded_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rows_after
FROM r WHERE loaded_at IS NOT NULL
"""


def sync_wait_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged ledger file, how many hours its changes waited for the load that merged them."""
    return history.wait_by_file(*_t(spark, folder, "staged_changes", "ledger_loads"), CURSOR)


SYNC_WAIT_BY_FILE_SQL = f"""
WITH f AS (
  SELECT unnest(string_split(file_name, ',')) AS file_name, {time_sql('loaded_at')} AS t
  FROM ledger_loads WHERE load_type = 'INCREMENTAL'
), l AS (SELECT file_name, min(t) AS loaded_at FROM f GROUP BY file_name),
r AS (
  SELECT s.file_name, loaded_at, updated_at,
         date_diff('microsecond', timezone('UTC', updated_at), loaded_at) / 3600000000.0 AS h
  FROM staged_changes s LEFT JOIN l USING (file_name)
)
SELECT file_name, loaded_at, count(updated_at) AS changes, min(h) AS min_hours, avg(h) AS avg_hours, max(h) AS max_hours
FROM r GROUP BY file_name, loaded_at
"""


def table_overview(spark: SparkSession, folder: str, schema: str = SCHEMA, table: str = TABLE) -> DataFrame:
    """One table's migration at a glance: rows on both sides, missing columns, files and loads."""
    tables, columns, there, there_columns, log, bulk, loads = _t(
        spark, folder, "catalog_tables", "catalog_columns", "target_tables", "target_columns", "sync_history", "load_history", "ledger_loads"
    )
    rows = reconcile.reconcile_loaded_counts(tables, there, log, schema, table)
    own = tables.where((F.lower("table_schema") == schema.lower()) & (F.lower("table_name") == table.lower()))
    per_table = reconcile.reconcile_columns(own, columns, there_columns).groupBy("table_schema", "table_name").agg(
        F.count(F.lit(1)).alias("columns_total"), F.count_if(~F.col("present")).alias("columns_missing")
    )
    files = history.initial_load_files(bulk, schema, table).groupBy("file_name").agg(
        F.bool_or(F.col("status").isin(*history.LOADED_STATUSES)).alias("loaded")
    )
    files = files.agg(F.count(F.lit(1)).alias("initial_files"), F.count_if(~F.col("loaded")).alias("failed_files"))
    loads = history.incremental_history(loads, schema, table).distinct().agg(
        F.count(F.lit(1)).alias("incremental_loads"), F.max(normalize_timestamp("loaded_at")).alias("last_incremental")
    )
    zero = F.lit(0).cast("bigint")
    return rows.join(per_table, ["table_schema", "table_name"], "left").select(
        *rows.columns,
        F.coalesce("columns_total", zero).alias("columns_total"),
        F.coalesce("columns_missing", zero).alias("columns_missing"),
        *[frame.select(c).scalar().alias(c) for frame in (files, loads) for c in frame.columns],
    )


TABLE_OVERVIEW_SQL = f"""
WITH c AS (
  SELECT table_schema, table_name, count(*) AS columns_total, count_if(NOT present) AS columns_missing
  FROM ({RECONCILE_COLUMNS_SQL}) GROUP BY ALL
), f AS (
  SELECT file_name, bool_or(status IN ('LOADED', 'PARTIALLY_LOADED')) AS ok FROM load_history WHERE {_OF_TABLE} GROUP BY file_name
), l AS (
  SELECT {time_sql('loaded_at')} AS t FROM (SELECT DISTINCT * FROM ledger_loads WHERE load_type = 'INCREMENTAL' AND {_OF_TABLE})
)
SELECT r.*, coalesce(columns_total, 0) AS columns_total, coalesce(columns_missing, 0) AS columns_missing,
       (SELECT count(*) FROM f) AS initial_files, (SELECT count_if(NOT ok) FROM f) AS failed_files,
       (SELECT count(*) FROM l) AS incremental_loads, (SELECT max(t) FROM l) AS last_incremental
FROM ({RECONCILE_LOADED_COUNTS_SQL}) r LEFT JOIN c USING (table_schema, table_name)
WHERE lower(table_schema) = '{SCHEMA}' AND lower(table_name) = '{TABLE}'
"""


def view_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """For each source view, whether every table it reads has arrived in the target."""
    return reconcile.view_readiness(*_t(spark, folder, "catalog_tables", "target_tables"))


def load_ingestion_dated_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The exported rows of tables that the source partitions by ingestion time, laid out by load date.

    The load date comes from the target's load log; rows of a table that it doesn't name form a group
    of their own.
    """
    tables, log, exports = _t(spark, folder, "catalog_tables", "load_history", "table_exports")
    dated = tables.where(is_base_table() & F.contains("ddl", F.lit("PARTITION BY DATE(_PARTITIONTIME)")))
    times = log.where(F.col("status").isin(*history.LOADED_STATUSES)).groupBy(
        F.lower("schema_name").alias("_schema"), F.lower("table_name").alias("_table")
    ).agg(F.max("last_load_time").alias("loaded_at"))
    wanted = dated.select("table_schema", "table_name").distinct().join(
        times, (F.lower("table_schema") == F.col("_schema")) & (F.lower("table_name") == F.col("_table")), "left"
    )
    rows = exports.join(wanted, ["table_schema", "table_name"]).select("table_schema", "table_name", "cells", "loaded_at")
    laid_out = write_clustered(rows, f"{new_workspace(spark, 'ingestion-dated')}/rows", "loaded_at")
    return laid_out.withColumn("load_date", F.to_date("loaded_at"))


LOAD_INGESTION_DATED_TABLES_SQL = """
WITH t AS (
  SELECT DISTINCT table_schema, table_name FROM catalog_tables
  WHERE table_type = 'BASE TABLE' AND NOT deleted AND contains(ddl, 'PARTITION BY DATE(_PARTITIONTIME)')
), h AS (
  SELECT lower(schema_name) AS s, lower(table_name) AS n, max(last_load_time) AS loaded_at
  FROM load_history WHERE status IN ('LOADED', 'PARTIALLY_LOADED') GROUP BY ALL
)
SELECT e.table_schema, e.table_name, cells, loaded_at, CAST(timezone('UTC', loaded_at) AS DATE) AS load_date
FROM table_exports e JOIN t USING (table_schema, table_name)
LEFT JOIN h ON s = lower(e.table_schema) AND n = lower(e.table_name)
"""

"""Jobs that audit the sync itself: replayed syncs, staged batches never merged, and sync lag.

Inputs: ``sync_history`` (the migration's own log, all text), ``staged_changes`` (the rows of the staged
increment files, with ``batch_id`` and ``file_name``; the ledger's, cursor ``updated_at``) and
``sync_state`` (the watermark table). The ``*_SQL`` constants state the same results in plain SQL over
those tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.operators import history as hist
from tablesync.operators import syncaudit as audit
from tablesync.plans.logs import count_sql, time_sql
from tablesync.session import use_utc
from tablesync.sources.store import state_from_control
from tablesync.sources.tables import load_table

CURSOR = "updated_at"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load_table(use_utc(spark), folder, name)


def sync_history_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Staged files synced more than once, with the counts of the first and later runs.

    A repeated sync of one file counts every row the first run inserted as updated again; ``replayed``
    marks files whose later runs all look exactly like that.
    """
    return audit.repeated_sync_files(hist.normalize_sync_history(_t(spark, folder, "sync_history")))


SYNC_HISTORY_CONSISTENCY_SQL = f"""
WITH t AS (
  SELECT schema_name, table_name, regexp_replace(file_name, ',+$', '') AS file_name,
         {time_sql('loaded_at')} AS loaded_at, {count_sql('no_of_insert')} AS ins,
         {count_sql('no_of_updates')} AS upd
  FROM sync_history WHERE load_type = 'INCREMENTAL'
), r AS (
  SELECT *,
         row_number() OVER (PARTITION BY schema_name, table_name, file_name
                            ORDER BY loaded_at ASC NULLS LAST, ins DESC NULLS LAST, upd ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY schema_name, table_name, file_name) AS runs
  FROM t
), f AS (SELECT schema_name, table_name, file_name, ins AS fi, upd AS fu FROM r WHERE rn = 1)
SELECT schema_name, table_name, file_name, max(runs) AS runs, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, max(fi) AS first_rows_inserted, max(fu) AS first_rows_updated,
       CAST(sum(coalesce(ins, 0)) - coalesce(max(fi), 0) AS BIGINT) AS later_rows_inserted,
       CAST(sum(coalesce(upd, 0)) - coalesce(max(fu), 0) AS BIGINT) AS later_rows_updated,
       bool_and(CASE WHEN rn = 1 THEN true ELSE coalesce(coalesce(ins, 0) = 0 AND upd = fi + fu, false) END) AS replayed
FROM r JOIN f USING (schema_name, table_name, file_name)
WHERE runs > 1
GROUP BY schema_name, table_name, file_name
"""


def stage_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Staged increment files that no INCREMENTAL history row names: exported but never merged."""
    files = audit.staged_file_summary(_t(spark, folder, "staged_changes"), CURSOR)
    return audit.stage_orphans(files, hist.normalize_sync_history(_t(spark, folder, "sync_history")))


# A staged file's path ends in <schema>/<table>/<table>-INC-<watermark>-<shard>.
_PATH = r"([^/]+)/([^/]+)/[^/]+$"

STAGE_ORPHANS_SQL = f"""
WITH f AS (
  SELECT file_name, min(batch_id) AS batch_id, count(*) AS staged_rows,
         min(CAST({CURSOR} AS TIMESTAMP)) AS min_cursor, max(CAST({CURSOR} AS TIMESTAMP)) AS max_cursor
  FROM staged_changes GROUP BY file_name
)
SELECT regexp_extract(file_name, '{_PATH}', 1) AS table_schema, regexp_extract(file_name, '{_PATH}', 2) AS table_name,
       batch_id, file_name, staged_rows, min_cursor, max_cursor
FROM f
WHERE NOT EXISTS (
  SELECT 1 FROM sync_history h
  WHERE h.load_type = 'INCREMENTAL' AND regexp_replace(h.file_name, ',+$', '') = f.file_name
)
"""


def watermark_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per copied, incremental table: its watermark, last sync, and how many staged rows lie past it."""
    state = state_from_control(_t(spark, folder, "sync_state"))
    staged = _t(spark, folder, "staged_changes")
    history = hist.normalize_sync_history(_t(spark, folder, "sync_history"))
    return audit.watermark_gaps(state, staged, CURSOR, history)


WATERMARK_GAP_REPORT_SQL = f"""
WITH s AS (
  SELECT DISTINCT table_schema, table_name,
         CASE WHEN NOT (ts_column IS NULL OR trim(ts_column) = '' OR ts_column = 'N') THEN ts_column END AS ts_column,
         CAST(last_export_date AS TIMESTAMP) AS watermark
  FROM sync_state WHERE copy_done = 'Y' AND lower(incremental) = 'true'
), r AS (
  SELECT lower(regexp_extract(file_name, '{_PATH}', 1)) AS _s, lower(regexp_extract(file_name, '{_PATH}', 2)) AS _t,
         CAST({CURSOR} AS TIMESTAMP) AS _c
  FROM staged_changes
), p AS (
  SELECT s.table_schema, s.table_name, count(*) AS staged_rows,
         count(*) FILTER (WHERE r._c > s.watermark) AS staged_rows_past, max(r._c) AS newest
  FROM r JOIN s ON r._s = lower(s.table_schema) AND r._t = lower(s.table_name)
  GROUP BY s.table_schema, s.table_name
), h AS (
  SELECT lower(schema_name) AS _s, lower(table_name) AS _t, max({time_sql('loaded_at')}) AS last_incremental_load
  FROM sync_history WHERE load_type = 'INCREMENTAL' GROUP BY 1, 2
)
SELECT s.table_schema, s.table_name, s.ts_column, s.watermark, h.last_incremental_load,
       CAST(coalesce(p.staged_rows, 0) AS BIGINT) AS staged_rows,
       CAST(coalesce(p.staged_rows_past, 0) AS BIGINT) AS staged_rows_past,
       p.newest AS newest_staged_cursor,
       (epoch_us(p.newest) - epoch_us(s.watermark)) / 3600000000.0 AS lag_hours,
       coalesce(p.staged_rows_past, 0) > 0 AS behind
FROM s
LEFT JOIN p ON p.table_schema = s.table_schema AND p.table_name = s.table_name
LEFT JOIN h ON h._s = lower(s.table_schema) AND h._t = lower(s.table_name)
"""


def sync_lag_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and month of the change: staged rows that arrived after their sync window, and how late."""
    return audit.lag_by_month(_t(spark, folder, "staged_changes"), CURSOR)


_FW = r"-INC-(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})-[^/]*$"

SYNC_LAG_BY_MONTH_SQL = f"""
WITH r AS (
  SELECT regexp_extract(file_name, '{_PATH}', 1) AS table_schema, regexp_extract(file_name, '{_PATH}', 2) AS table_name,
         batch_id, timezone('UTC', {CURSOR}) AS c,
         try_strptime(nullif(regexp_extract(file_name, '{_FW}', 1), ''), '%Y-%m-%d %H:%M:%S') AS w
  FROM staged_changes
)
SELECT table_schema, table_name, CAST(date_trunc('month', c) AS DATE) AS month,
       count(*) AS staged_rows, count(DISTINCT batch_id) AS batches,
       count(*) FILTER (WHERE c < w) AS late_rows, count(*) FILTER (WHERE c = w) AS tie_rows,
       avg(CASE WHEN c < w THEN (epoch_us(w) - epoch_us(c)) / 3600000000.0 END) AS avg_late_hours,
       max(CASE WHEN c < w THEN (epoch_us(w) - epoch_us(c)) / 3600000000.0 END) AS max_late_hours,
       CAST(count(*) FILTER (WHERE c < w) + count(*) FILTER (WHERE c = w) AS DOUBLE) / count(*) AS late_share
FROM r
GROUP BY 1, 2, 3
"""

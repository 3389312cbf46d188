"""Jobs on the load logs and run logs: typed history, report filters, summaries and log entries.

Inputs: ``sync_history`` (the migration's own log, all text), ``load_history`` (the target's bulk-load
log) and ``run_log`` (raw lines of the migration's log files). The ``*_SQL`` constants state the same
results in plain SQL; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.functions import logs as runlogs
from tablesync.functions.timestamps import LOGGED_TIME
from tablesync.operators import history as hist
from tablesync.session import new_workspace, use_utc
from tablesync.sources.store import SyncStore, content_key
from tablesync.sources.tables import load_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load_table(use_utc(spark), folder, name)


def time_sql(col: str) -> str:
    p = LOGGED_TIME.replace("'", "''")

    def g(i: int) -> str:
        return f"regexp_extract({col}, '{p}', {i})"

    wall = (
        f"try_cast({g(1)} || ' ' || {g(2)} || CASE WHEN {g(3)} <> '' THEN '.' || left({g(3)}, 6) ELSE '' END AS TIMESTAMP)"
    )
    minutes = f"(CAST(substr({g(4)}, 3, 2) AS INTEGER) * 60 + CAST(substr({g(4)}, 5, 2) AS INTEGER))"
    sign = f"(CASE WHEN substr({g(4)}, 2, 1) = '-' THEN -1 ELSE 1 END)"
    shifted = f"CASE WHEN {g(4)} <> '' THEN {wall} - to_minutes({sign} * {minutes}) ELSE {wall} END"
    return f"CASE WHEN regexp_matches({col}, '{p}') THEN {shifted} END"


def count_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+') THEN try_cast(trim({col}) AS BIGINT) END"


def normalize_sync_history(spark: SparkSession, folder: str) -> DataFrame:
    """The migration history with integer counts, UTC load times and clean file names."""
    return hist.normalize_sync_history(_t(spark, folder, "sync_history"))


NORMALIZE_SYNC_HISTORY_SQL = f"""
SELECT database_name, schema_name, table_name, load_type, regexp_replace(file_name, ',+$', '') AS file_name,
       {count_sql('no_of_rows')} AS rows_total, {count_sql('no_of_updates')} AS rows_updated,
       {count_sql('no_of_insert')} AS rows_inserted, {time_sql('loaded_at')} AS loaded_at
FROM sync_history
"""


def normalize_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Logged load times, written as text in several forms and zones, as zoneless UTC timestamps."""
    return hist.logged_times(_t(spark, folder, "sync_history"))


NORMALIZE_TIMESTAMP_SQL = f"SELECT file_name, loaded_at, {time_sql('loaded_at')} AS loaded_at_utc FROM sync_history"


def incremental_volume_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly incremental syncs per table: loads, rows inserted and rows updated."""
    return hist.incremental_volume_by_table(_t(spark, folder, "sync_history"))


INCREMENTAL_VOLUME_BY_TABLE_SQL = f"""
WITH r AS (
  SELECT schema_name, table_name, CAST(date_trunc('month', {time_sql('loaded_at')}) AS DATE) AS month,
         coalesce({count_sql('no_of_insert')}, 0) AS ins, coalesce({count_sql('no_of_updates')}, 0) AS upd
  FROM sync_history WHERE load_type = 'INCREMENTAL'
)
SELECT schema_name, table_name, month, count(*) AS loads, CAST(sum(ins) AS BIGINT) AS rows_inserted,
       CAST(sum(upd) AS BIGINT) AS rows_updated
FROM r WHERE month IS NOT NULL GROUP BY ALL
"""


def incremental_history(spark: SparkSession, folder: str, schema: str = "SALES_00001") -> DataFrame:
    """The incremental loads recorded for the tables of a schema."""
    return hist.incremental_history(_t(spark, folder, "sync_history"), schema)


INCREMENTAL_HISTORY_SQL = (
    "SELECT * FROM sync_history WHERE lower(schema_name) = lower('SALES_00001') AND load_type = 'INCREMENTAL'"
)


def initial_load_files(spark: SparkSession, folder: str, schema: str = "finance", table: str = "ledger_entries") -> DataFrame:
    """The files of one table's initial bulk load, from the target's load log."""
    return hist.initial_load_files(_t(spark, folder, "load_history"), schema, table)


INITIAL_LOAD_FILES_SQL = """
SELECT file_name, last_load_time, status, row_count, row_parsed FROM load_history
WHERE lower(schema_name) = 'finance' AND lower(table_name) = 'ledger_entries'
"""


def append_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """The target's bulk-load log appended to the history as typed INITIAL rows, twice, as a retry
    would; the history keeps one copy."""
    rows = hist.initial_history_rows(_t(spark, folder, "load_history"))
    store = SyncStore(new_workspace(spark, "history"))
    typed = rows.selectExpr(
        "CAST(NULL AS STRING) AS table_catalog", "*", "CAST(0 AS BIGINT) AS batch_id"
    )
    for _ in range(2):
        store.append_history(typed, content_key("bulk-load-log", typed))
    return store.history(spark).where("load_type = 'INITIAL'").select(*rows.columns)


APPEND_LOAD_HISTORY_SQL = """
SELECT schema_name AS table_schema, table_name, 'INITIAL' AS load_type, file_name, row_parsed AS rows_total,
       CAST(NULL AS BIGINT) AS rows_updated, row_count AS rows_inserted, error_count AS errors_seen,
       last_load_time AS loaded_at, status
FROM (SELECT DISTINCT * FROM load_history) WHERE status IN ('LOADED', 'PARTIALLY_LOADED')
"""


def load_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per target table: files, attempts, failures, rows in error, and whether every file loaded."""
    return hist.load_error_summary(_t(spark, folder, "load_history"))


LOAD_ERROR_SUMMARY_SQL = """
WITH f AS (
  SELECT schema_name, table_name, file_name, count(*) AS a, count_if(status = 'LOAD_FAILED') AS fa,
         count_if(status = 'PARTIALLY_LOADED') AS pa, sum(error_count) AS e, bool_or(status = 'LOADED') AS l
  FROM (SELECT DISTINCT * FROM load_history) GROUP BY ALL
)
SELECT schema_name, table_name, count(*) AS files, CAST(sum(a) AS BIGINT) AS attempts,
       CAST(sum(fa) AS BIGINT) AS failed_attempts, CAST(sum(pa) AS BIGINT) AS partial_attempts,
       CAST(sum(e) AS BIGINT) AS error_rows, bool_and(l) AS all_loaded
FROM f GROUP BY ALL
"""


def parse_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Raw run logs as one row per entry, multi-line messages joined."""
    return runlogs.parse_run_log(_t(spark, folder, "run_log"))


_H = runlogs.HEADER.replace("'", "''")

PARSE_RUN_LOG_SQL = f"""
WITH l AS (SELECT DISTINCT log_file, line_no, line FROM run_log),
e AS (
  SELECT *, max(CASE WHEN regexp_full_match(line, '{_H}') THEN line_no END)
              OVER (PARTITION BY log_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS entry
  FROM l
), g AS (
  SELECT log_file, entry, max(CASE WHEN line_no = entry THEN line END) AS header,
         string_agg(CASE WHEN line_no = entry THEN regexp_extract(line, '{_H}', 4) ELSE line END, chr(10)
                    ORDER BY line_no) AS body
  FROM e WHERE entry IS NOT NULL GROUP BY log_file, entry
)
SELECT log_file, entry AS line_no, try_cast(regexp_extract(header, '{_H}', 1) AS TIMESTAMP) AS ts,
       trim(regexp_extract(header, '{_H}', 2)) AS level, trim(regexp_extract(header, '{_H}', 3)) AS logger,
       regexp_replace(body, '\\n+$', '') AS message
FROM g
"""


def log_errors_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per run log: entries, errors, warnings, and the first and last entry time."""
    return runlogs.log_errors_by_run(_t(spark, folder, "run_log"))


LOG_ERRORS_BY_RUN_SQL = f"""
WITH h AS (
  SELECT log_file, try_cast(regexp_extract(line, '{_H}', 1) AS TIMESTAMP) AS ts,
         trim(regexp_extract(line, '{_H}', 2)) AS level
  FROM (SELECT DISTINCT log_file, line_no, line FROM run_log) WHERE regexp_full_match(line, '{_H}')
)
SELECT log_file, count(*) AS entries, count_if(level IN ('ERROR', 'CRITICAL')) AS errors,
       count_if(level = 'WARNING') AS warnings, min(ts) AS first_ts, max(ts) AS last_ts
FROM h GROUP BY log_file
"""

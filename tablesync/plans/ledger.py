"""Jobs on one synced table: the finance ledger (``finance.ledger_entries``, key ``entry_id``,
cursor ``updated_at``), as the sync receives it.

Inputs: ``sync_state`` (the watermark table), ``base_rows`` (the target copy after the initial load) and
``staged_changes`` (the rows of the staged increment files, with ``batch_id`` and ``file_name``).
Jobs that write keep their output under a new folder below the session's checkpoint folder.

The ``*_SQL`` constants state the same results in plain SQL over those tables; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.variant import nested_to_variant as to_variant
from tablesync.operators import quality, state as st
from tablesync.operators.conform import conform_columns as conform, manifest_columns, null_tokens as tokens
from tablesync.operators.load import load_metrics as per_file_metrics
from tablesync.operators.merge import align_to, latest_per_key as newest, merge_metrics as metrics, merge_upsert as upsert
from tablesync.plans.migrate import load_snapshot
from tablesync.plans.sync import replay_batches, seed_state, state_row, sync_pending, sync_placeable, sync_table
from tablesync.session import new_workspace, use_utc
from tablesync.sources import stage
from tablesync.sources.buckets import read_target
from tablesync.sources.published import publish
from tablesync.sources.store import SyncStore, state_from_control
from tablesync.sources.tables import load_table
from tablesync.sources.target import write_clustered

SCHEMA, TABLE, KEY, CURSOR = "finance", "ledger_entries", "entry_id", "updated_at"
LINEAGE = ["batch_id", "file_name"]

# Column lists of the ledger tables, used by the SQL statements below.
BASE_COLUMNS = [
    "entry_id", "account_code", "entry_type", "amount", "currency", "memo", "tags", "counterparty",
    "is_void", "booked_on", "local_at", "updated_at",
]
STAGED_COLUMNS = BASE_COLUMNS + ["region_code", "batch_id", "file_name"]
STRING_COLUMNS = {"account_code", "entry_type", "currency", "memo", "region_code", "file_name"}
_TIE = ", ".join(
    f"{c} DESC NULLS LAST" for c in STAGED_COLUMNS if c not in ("entry_id", "updated_at", "batch_id", "file_name")
)
_BASE = ", ".join(BASE_COLUMNS)
_W = (
    "(SELECT timezone('UTC', max(last_export_date)) FROM sync_state "
    f"WHERE lower(table_schema) = '{SCHEMA}' AND lower(table_name) = '{TABLE}')"
)


def _tokens_sql(columns: list[str]) -> str:
    return ", ".join(
        f"CASE WHEN {c} IN ('NULL', 'null') THEN NULL ELSE {c} END AS {c}" if c in STRING_COLUMNS else c
        for c in columns
    )


def _newest_sql(source: str, order: str) -> str:
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY {order}) AS _rn "
        f"FROM {source} WHERE entry_id IS NOT NULL) WHERE _rn = 1 "
        f"UNION ALL SELECT * FROM {source} WHERE entry_id IS NULL"
    )


_BY_CURSOR = f"updated_at DESC NULLS LAST, batch_id DESC, file_name DESC, {_TIE}"


def _merge_sql(delta: str) -> str:
    replaced = ", ".join(f"CASE WHEN k.entry_id IS NOT NULL THEN k.{c} ELSE t.{c} END AS {c}" for c in BASE_COLUMNS)
    return (
        f"SELECT {replaced} FROM base_rows t LEFT JOIN (SELECT * FROM {delta} WHERE entry_id IS NOT NULL) k "
        f"ON t.entry_id = k.entry_id "
        f"UNION ALL SELECT {_BASE} FROM {delta} WHERE entry_id IS NULL "
        f"OR entry_id NOT IN (SELECT entry_id FROM base_rows WHERE entry_id IS NOT NULL)"
    )


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [load_table(spark, folder, n) for n in names]


def _watermark(state: DataFrame) -> dt.datetime | None:
    return st.stored_watermark(state, SCHEMA, TABLE)


def _empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame([], df.schema)


def _since_state(staged: DataFrame, state: DataFrame) -> DataFrame:
    wm = _watermark(state)
    return st.filter_since(staged, CURSOR, wm) if wm is not None else _empty_like(staged.sparkSession, staged)


# --- state ----------------------------------------------------------------------------------------
def lookup_state(spark: SparkSession, folder: str, schema: str = "SALES_00001", table: str | None = None) -> DataFrame:
    """The sync state of a schema, or of one table, names compared without case."""
    (state,) = _tables(spark, folder, "sync_state")
    return st.lookup_state(state, schema, table)


LOOKUP_STATE_SQL = "SELECT * FROM sync_state WHERE lower(table_schema) = lower('SALES_00001')"


def pending_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Tables waiting for the initial load or for an incremental sync."""
    (state,) = _tables(spark, folder, "sync_state")
    return st.pending_tables(state)


PENDING_TABLES_SQL = """
WITH s AS (SELECT DISTINCT * FROM sync_state)
SELECT table_catalog, table_schema, table_name, ts_column, key_column, last_export_date, 'initial' AS phase
FROM s WHERE copy_done = 'N'
UNION ALL
SELECT table_catalog, table_schema, table_name, ts_column, key_column, last_export_date, 'incremental' AS phase
FROM s WHERE copy_done = 'Y' AND lower(incremental) = 'true'
"""


def advance_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The state after a sync of the ledger: its watermark moved up to the largest staged cursor."""
    state, staged = _tables(spark, folder, "sync_state", "staged_changes")
    return st.advance_watermark(state, st.table_maxima(staged, SCHEMA, TABLE, CURSOR))


ADVANCE_WATERMARK_SQL = f"""
WITH s AS (SELECT DISTINCT *, lower(table_schema) = '{SCHEMA}' AND lower(table_name) = '{TABLE}' AS hit FROM sync_state)
SELECT table_catalog, table_schema, table_name, table_columns, export_type,
       CASE WHEN hit THEN 'Y' ELSE copy_done END AS copy_done,
       CASE WHEN hit THEN greatest(last_export_date,
                                   coalesce((SELECT timezone('UTC', max(updated_at)) FROM staged_changes), last_export_date))
            ELSE last_export_date END AS last_export_date,
       ts_column, key_column, incremental
FROM s
"""


def count_delta(spark: SparkSession, folder: str) -> DataFrame:
    """How many staged rows a sync past the ledger's stored watermark would copy."""
    state, staged = _tables(spark, folder, "sync_state", "staged_changes")
    wm = _watermark(state)
    if wm is None:
        return staged.where(F.lit(False)).agg(F.count(F.lit(1)).alias("rows_waiting"))
    return st.count_delta(staged, CURSOR, wm)


COUNT_DELTA_SQL = f"SELECT count(*) AS rows_waiting FROM staged_changes WHERE updated_at > {_W}"


def high_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The largest cursor of the target copy, as a zoneless UTC wall time."""
    (base,) = _tables(spark, folder, "base_rows")
    return st.high_watermark(base, CURSOR)


HIGH_WATERMARK_SQL = "SELECT timezone('UTC', max(updated_at)) AS high_watermark FROM base_rows"


def delta_from_state(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows newer than the ledger's watermark, read from the state inside the same plan."""
    state, staged = _tables(spark, folder, "sync_state", "staged_changes")
    return st.delta_from_state(staged, state, SCHEMA, TABLE, CURSOR)


DELTA_FROM_STATE_SQL = f"SELECT * FROM staged_changes WHERE updated_at > {_W}"


def filter_since_watermark(spark: SparkSession, folder: str, watermark: str = "2024-10-21 00:00:00") -> DataFrame:
    """Staged rows strictly newer than a given watermark."""
    (staged,) = _tables(spark, folder, "staged_changes")
    return st.filter_since(staged, CURSOR, watermark)


FILTER_SINCE_WATERMARK_SQL = "SELECT * FROM staged_changes WHERE updated_at > TIMESTAMPTZ '2024-10-21 00:00:00+00'"


# --- stage and load -------------------------------------------------------------------------------
def export_full_snapshot(spark: SparkSession, folder: str, batch_id: int = 1) -> DataFrame:
    """Stage the target copy as one full batch (written twice, as a retry would) and read it back."""
    (base,) = _tables(spark, folder, "base_rows")
    root = new_workspace(spark, "export-full")
    stage.export_full(base, root, SCHEMA, TABLE, batch_id)
    path = stage.export_full(base, root, SCHEMA, TABLE, batch_id)
    return spark.read.schema(base.schema).parquet(path)


EXPORT_FULL_SNAPSHOT_SQL = "SELECT * FROM base_rows"


def export_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the rows past the stored watermark as a batch named after it; nothing when none qualify."""
    state, staged = _tables(spark, folder, "sync_state", "staged_changes")
    wm = _watermark(state)
    kept = staged.drop(*LINEAGE)
    if wm is None:
        return _empty_like(spark, kept)
    root = new_workspace(spark, "export-inc")
    path, _ = stage.export_incremental(staged, CURSOR, wm, root, SCHEMA, TABLE, drop=tuple(LINEAGE))
    if path is None:
        return _empty_like(spark, kept)
    return spark.read.schema(kept.schema).parquet(path)


EXPORT_INCREMENT_SQL = f"SELECT * EXCLUDE (batch_id, file_name) FROM staged_changes WHERE updated_at > {_W}"


def scan_stage_batch(spark: SparkSession, folder: str, watermark_text: str = "2024-09-23 00:00:00") -> DataFrame:
    """The staged rows of the one increment named after a watermark."""
    (staged,) = _tables(spark, folder, "staged_changes")
    return stage.staged_rows_matching(staged, TABLE, watermark_text)


SCAN_STAGE_BATCH_SQL = "SELECT * FROM staged_changes WHERE contains(file_name, 'ledger_entries-INC-2024-09-23 00:00:00-')"


def find_stage_files(spark: SparkSession, folder: str, pattern: str = ".*ledger_entries-INC-2024-(09|10)-.*") -> DataFrame:
    """The distinct staged files whose whole name matches a pattern."""
    (staged,) = _tables(spark, folder, "staged_changes")
    return stage.staged_files_matching(staged, pattern)


FIND_STAGE_FILES_SQL = (
    "SELECT DISTINCT file_name FROM staged_changes WHERE regexp_full_match(file_name, '.*ledger_entries-INC-2024-(09|10)-.*')"
)


def _manifest(state: DataFrame) -> list[str]:
    row = st.lookup_state(state, SCHEMA, TABLE).select("table_columns").orderBy("table_columns").first()
    return manifest_columns(row["table_columns"]) if row else []


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows projected onto the ledger's frozen manifest, cursor as zoneless UTC."""
    state, staged = _tables(spark, folder, "sync_state", "staged_changes")
    return conform(staged, _manifest(state), CURSOR)


CONFORM_COLUMNS_SQL = (
    "SELECT " + ", ".join(c if c != "updated_at" else "timezone('UTC', updated_at) AS updated_at" for c in BASE_COLUMNS)
    + " FROM staged_changes"
)


def null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows with the exact texts 'NULL' and 'null' in top-level string columns made NULL."""
    (staged,) = _tables(spark, folder, "staged_changes")
    return tokens(staged)


NULL_TOKENS_SQL = f"SELECT {_tokens_sql(STAGED_COLUMNS)} FROM staged_changes"


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged file: rows parsed, rows loaded into the target's types, and rows failing conversion."""
    staged, base = _tables(spark, folder, "staged_changes", "base_rows")
    return per_file_metrics(staged, base.schema, "file_name")


LOAD_METRICS_SQL = """
SELECT file_name, count(*) AS rows_parsed, count(*) AS rows_loaded, CAST(0 AS BIGINT) AS errors_seen
FROM staged_changes GROUP BY file_name
"""


def load_initial_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load the staged snapshot through the manifest projection and read the target back."""
    state, base = _tables(spark, folder, "sync_state", "base_rows")
    store = SyncStore(new_workspace(spark, "load-initial"))
    staged_path = stage.export_full(base, store.stage, SCHEMA, TABLE, 0)
    row = {"table_catalog": None, "table_schema": SCHEMA, "table_name": TABLE,
           "table_columns": ",".join(_manifest(state)) or None}
    target_path, per_file, _ = load_snapshot(spark, store, staged_path, row, base.schema)
    per_file.unpersist()
    return spark.read.parquet(target_path)


LOAD_INITIAL_SNAPSHOT_SQL = f"SELECT {_tokens_sql(BASE_COLUMNS)} FROM base_rows"


def write_clustered_target(spark: SparkSession, folder: str) -> DataFrame:
    """The target copy written with files grouped by its partitioning column's date, read back."""
    base, columns = _tables(spark, folder, "base_rows", "catalog_columns")
    layout = (
        columns.where(
            (F.col("table_schema") == SCHEMA) & (F.col("table_name") == TABLE) & (F.col("is_partitioning_column") == "YES")
        )
        .select("column_name")
        .orderBy("column_name")
        .first()
    )
    path = f"{new_workspace(spark, 'clustered')}/{SCHEMA}/{TABLE}"
    return write_clustered(base, path, layout["column_name"] if layout else "booked_on")


WRITE_CLUSTERED_TARGET_SQL = "SELECT * FROM base_rows"


def nested_to_variant(spark: SparkSession, folder: str) -> DataFrame:
    """The target copy with its struct and array columns stored as variant values."""
    (base,) = _tables(spark, folder, "base_rows")
    return to_variant(base)


# --- merge ----------------------------------------------------------------------------------------
def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The newest staged row per key (cursor, then batch, then file); NULL-key rows pass through."""
    (staged,) = _tables(spark, folder, "staged_changes")
    return newest(staged, [KEY], [CURSOR] + LINEAGE)


LATEST_PER_KEY_SQL = f"WITH s AS (SELECT * FROM staged_changes) {_newest_sql('s', _BY_CURSOR)}"


def merge_upsert(spark: SparkSession, folder: str, batch_id: int = 12) -> DataFrame:
    """The target copy after upserting one staged batch, newest row per key, without a recency test."""
    base, staged = _tables(spark, folder, "base_rows", "staged_changes")
    batch = staged.where(F.col("batch_id") == batch_id)
    return upsert(base, align_to(newest(batch, [KEY], [CURSOR] + LINEAGE), base.schema), [KEY])


MERGE_UPSERT_SQL = f"""
WITH b AS (SELECT * FROM staged_changes WHERE batch_id = 12),
     d AS ({_newest_sql('b', _BY_CURSOR)})
{_merge_sql('d')}
"""

_SYNC_DELTA = f"""
p AS (SELECT {_tokens_sql(STAGED_COLUMNS)} FROM staged_changes WHERE updated_at > {_W}),
d AS ({_newest_sql('p', _BY_CURSOR)})
"""


def merge_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a sync past the stored watermark would insert and update in the target copy."""
    state, base, staged = _tables(spark, folder, "sync_state", "base_rows", "staged_changes")
    delta = tokens(_since_state(staged, state))
    return metrics(base, delta, [KEY])


MERGE_METRICS_SQL = f"""
WITH {_SYNC_DELTA},
u AS (SELECT count(*) AS n FROM base_rows WHERE entry_id IN (SELECT entry_id FROM d WHERE entry_id IS NOT NULL)),
i AS (SELECT count(*) AS n FROM d WHERE entry_id IS NULL
      OR entry_id NOT IN (SELECT entry_id FROM base_rows WHERE entry_id IS NOT NULL))
SELECT (SELECT n FROM i) AS rows_inserted, (SELECT n FROM u) AS rows_updated,
       (SELECT n FROM i) + (SELECT n FROM u) AS rows_total
"""


def _seeded_store(spark: SparkSession, folder: str, label: str) -> SyncStore:
    (state,) = _tables(spark, folder, "sync_state")
    store = SyncStore(new_workspace(spark, label))
    seed_state(spark, store, state_from_control(state), {(SCHEMA, TABLE): f"{folder.rstrip('/')}/base_rows.parquet"})
    return store


def sync_table_increment(spark: SparkSession, folder: str) -> DataFrame:
    """One incremental sync of the ledger; returns the new target version.

    The staged rows stand for the source; the sync stages its delta, merges, logs and advances the
    watermark in its own store, then runs a second time to show that a rerun changes nothing.
    """
    (staged,) = _tables(spark, folder, "staged_changes")
    store = _seeded_store(spark, folder, "sync")
    for _ in range(2):
        sync_table(spark, store, staged, SCHEMA, TABLE)
    return read_target(spark, state_row(store, spark, SCHEMA, TABLE))


SYNC_TABLE_INCREMENT_SQL = f"WITH {_SYNC_DELTA} {_merge_sql('d')}"


def publish_synced_ledger(spark: SparkSession, folder: str, first_batches: int = 6) -> DataFrame:
    """The ledger as its readers see it by name after two syncs, of the first staged batches and of the others."""
    base, staged = _tables(spark, folder, "base_rows", "staged_changes")
    store = _seeded_store(spark, folder, "publish")
    row = state_row(store, spark, SCHEMA, TABLE)
    name = row["table_schema"], row["table_name"]
    publish(spark, store.root, *name, [row["target_path"]], base.schema)
    first = F.col("batch_id") <= first_batches
    for batches in (first, ~first):
        sync_table(spark, store, staged.where(batches), *name)
    return spark.table(".".join(f"`{n}`" for n in name))


PUBLISH_SYNCED_LEDGER_SQL = f"""
WITH p AS (SELECT {_tokens_sql(STAGED_COLUMNS)} FROM staged_changes),
s1 AS (SELECT * FROM p WHERE batch_id <= 6 AND updated_at > {_W}),
s2 AS (SELECT * FROM p WHERE batch_id > 6 AND updated_at > coalesce((SELECT max(updated_at) FROM s1), {_W})),
s AS (SELECT * FROM s2 UNION ALL SELECT * FROM s1
      WHERE entry_id IS NULL OR entry_id NOT IN (SELECT entry_id FROM s2 WHERE entry_id IS NOT NULL)),
d AS ({_newest_sql('s', _BY_CURSOR)})
{_merge_sql('d')}
"""


def scan_mixed_batches(spark: SparkSession, folder: str, late_column: str = "region_code") -> DataFrame:
    """All staged ledger batches read as one table; the early ones are staged without a column they never had."""
    (staged,) = _tables(spark, folder, "staged_changes")
    root = f"{new_workspace(spark, 'mixed-batches')}/stage"
    filled = staged.groupBy("batch_id").agg(F.count(late_column).alias("n")).collect()
    batches = []
    for has_column in (False, True):
        own = [r["batch_id"] for r in filled if (r["n"] > 0) == has_column]
        rows = staged.where(F.col("batch_id").isin(own)).withColumn("batch", F.col("batch_id"))
        (rows if has_column else rows.drop(late_column)).write.partitionBy("batch").parquet(f"{root}/{has_column}")
        batches += [f"{root}/{has_column}/batch={b}" for b in own]
    return stage.scan_batches(spark, batches, staged.schema)


SCAN_MIXED_BATCHES_SQL = "SELECT * FROM staged_changes"


def sync_pending_tables(spark: SparkSession, folder: str) -> DataFrame:
    """One sync cycle for every copied, incremental table that has staged rows; returns its history.

    Only the ledger has staged rows in these inputs; the other pending tables have nothing to read.
    """
    (staged,) = _tables(spark, folder, "staged_changes")
    store = _seeded_store(spark, folder, "sync-pending")

    def sources(schema: str, table: str) -> DataFrame | None:
        return staged if (schema.lower(), table.lower()) == (SCHEMA, TABLE) else None

    sync_pending(spark, store, sources)
    return store.history(spark).select(
        "table_schema", "table_name", "load_type", "rows_total", "rows_updated", "rows_inserted", "status", "batch_id"
    )


def replay_increments_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """The target after applying the twelve staged batches in order, each past the watermark the
    previous one left."""
    state, base, staged = _tables(spark, folder, "sync_state", "base_rows", "staged_changes")
    wm = _watermark(state) or dt.datetime(1970, 1, 1)
    store = SyncStore(new_workspace(spark, "replay"))
    return replay_batches(spark, store, staged, base, SCHEMA, TABLE, wm, [KEY], CURSOR)


REPLAY_INCREMENTS_IN_ORDER_SQL = f"""
WITH pb AS (SELECT batch_id, max(updated_at) AS bmax FROM staged_changes GROUP BY batch_id),
lim AS (SELECT batch_id,
               greatest({_W}, coalesce(max(bmax) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                                       {_W})) AS before
        FROM pb),
app AS (SELECT s.* FROM staged_changes s JOIN lim USING (batch_id) WHERE s.updated_at > lim.before),
p AS (SELECT {_tokens_sql(STAGED_COLUMNS)} FROM app),
d AS ({_newest_sql('p', f"batch_id DESC, updated_at DESC NULLS LAST, file_name DESC, {_TIE}")})
{_merge_sql('d')}
"""


# --- checks on staged changes ---------------------------------------------------------------------
def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows without a key or a cursor, set aside in their own table with the reason; all other
    rows go on to the merge."""
    (staged,) = _tables(spark, folder, "staged_changes")
    store = _seeded_store(spark, folder, "quarantine")
    _, path = sync_placeable(spark, store, staged, SCHEMA, TABLE, KEY, CURSOR)
    return spark.read.parquet(path)


QUARANTINE_BAD_ROWS_SQL = """
SELECT *, CASE WHEN entry_id IS NULL THEN 'null_key' ELSE 'null_cursor' END AS reason
FROM staged_changes WHERE entry_id IS NULL OR updated_at IS NULL
"""


def dropped_changes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows a sync at the stored watermark silently loses, with the reason."""
    state, staged = _tables(spark, folder, "sync_state", "staged_changes")
    wm = _watermark(state)
    keep = ["entry_id", "batch_id", "file_name", "updated_at"]
    if wm is None:
        return staged.where(F.col(CURSOR).isNull()).select(*keep, F.lit("null_cursor").alias("reason"))
    return quality.dropped_changes(staged, CURSOR, wm, keep)


DROPPED_CHANGES_REPORT_SQL = f"""
SELECT entry_id, batch_id, file_name, updated_at,
       CASE WHEN updated_at IS NULL THEN 'null_cursor' WHEN updated_at = {_W} THEN 'tie' ELSE 'late' END AS reason
FROM staged_changes WHERE updated_at IS NULL OR updated_at <= {_W}
"""


def change_loss_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged batch, how many rows a strict filter at its own watermark would lose."""
    (staged,) = _tables(spark, folder, "staged_changes")
    return quality.change_loss_by_batch(staged, CURSOR, TABLE)


CHANGE_LOSS_BY_BATCH_SQL = """
WITH s AS (
  SELECT *, CAST(try_strptime(regexp_extract(file_name, 'ledger_entries-INC-(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2})', 1),
                              '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS fw
  FROM staged_changes
), c AS (
  SELECT batch_id, count(*) AS rows,
         count_if(timezone('UTC', updated_at) < fw) AS late,
         count_if(timezone('UTC', updated_at) = fw) AS ties,
         count_if(updated_at IS NULL) AS null_cursor
  FROM s GROUP BY batch_id
)
SELECT batch_id, rows, late, ties, null_cursor, CAST(late + ties + null_cursor AS DOUBLE) / rows AS lost_share FROM c
"""


def duplicate_delta_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys staged more than once, with their version count and cursor range."""
    (staged,) = _tables(spark, folder, "staged_changes")
    return quality.duplicate_keys(staged, KEY, CURSOR)


DUPLICATE_DELTA_KEYS_SQL = f"""
WITH e AS (SELECT {', '.join(STAGED_COLUMNS)}, count(*) AS n FROM staged_changes WHERE entry_id IS NOT NULL GROUP BY ALL)
SELECT entry_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
FROM e GROUP BY entry_id HAVING sum(n) > 1
"""


def target_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held more than once in the target copy."""
    (base,) = _tables(spark, folder, "base_rows")
    return quality.key_copies(base, KEY)


TARGET_DUPLICATE_KEYS_SQL = (
    "SELECT entry_id, count(*) AS copies FROM base_rows WHERE entry_id IS NOT NULL GROUP BY entry_id HAVING count(*) > 1"
)


def top_changed_keys(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The keys with the most staged changes, to expose skew before a merge."""
    (staged,) = _tables(spark, folder, "staged_changes")
    return quality.top_changed_keys(staged, KEY, k)


TOP_CHANGED_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY changes DESC, entry_id) AS INTEGER) AS rank, entry_id, changes
FROM (SELECT entry_id, count(*) AS changes FROM staged_changes WHERE entry_id IS NOT NULL GROUP BY entry_id)
QUALIFY rank <= 10
"""


def approx_changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged batch, an estimate of its distinct changed keys."""
    (staged,) = _tables(spark, folder, "staged_changes")
    return quality.approx_changed_keys(staged, KEY)

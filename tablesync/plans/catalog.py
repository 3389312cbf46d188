"""Catalog jobs: inventories, selection, keys and cursors, manifests, column lists, types, DDL, views.

Each job takes the Spark session and the folder holding the catalog tables (``catalog_tables``,
``catalog_columns``, ``key_usage``, ``sync_state``, ``target_tables``). The ``*_SQL`` constants state
the same results in plain SQL over those tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.functions import sqltext
from tablesync.functions import types as ftypes
from tablesync.operators import catalog as cat
from tablesync.session import use_utc
from tablesync.sources.tables import load_table

TID = "table_catalog, table_schema, table_name"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load_table(use_utc(spark), folder, name)


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every source table and view with its type and row count."""
    return cat.table_inventory(_t(spark, folder, "catalog_tables"))


TABLE_INVENTORY_SQL = f"SELECT DISTINCT {TID}, table_type, total_rows FROM catalog_tables"


def column_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the listed source tables with position, nullability and source type."""
    return cat.column_inventory(_t(spark, folder, "catalog_columns"), _t(spark, folder, "catalog_tables"))


COLUMN_INVENTORY_SQL = f"""
SELECT DISTINCT c.table_catalog, c.table_schema, c.table_name, c.column_name, c.ordinal_position,
       c.is_nullable = 'YES' AS is_nullable, c.data_type
FROM catalog_columns c
WHERE EXISTS (SELECT 1 FROM catalog_tables t
              WHERE t.table_catalog = c.table_catalog AND t.table_schema = c.table_schema
                AND t.table_name = c.table_name)
"""


def column_list(spark: SparkSession, folder: str, prefix: str = "INC.") -> DataFrame:
    """Each table's column names, prefixed, joined by ',' in ordinal order."""
    return cat.column_list(_t(spark, folder, "catalog_columns"), prefix)


def _list_sql(prefix: str) -> str:
    return f"""
SELECT {TID}, string_agg('{prefix}' || column_name, ',' ORDER BY ordinal_position, column_name) AS table_columns
FROM (SELECT DISTINCT {TID}, column_name, ordinal_position FROM catalog_columns)
GROUP BY ALL
"""


COLUMN_LIST_SQL = _list_sql("INC.")


def select_tables(spark: SparkSession, folder: str, schema: str = "finance") -> DataFrame:
    """The chosen, undeleted base tables: every pair in the sync state plus all tables of ``schema``."""
    state = _t(spark, folder, "sync_state")
    selection = state.select("table_schema", "table_name").unionByName(
        spark.createDataFrame([(schema, None)], "table_schema string, table_name string")
    )
    return cat.select_tables(_t(spark, folder, "catalog_tables"), selection)


SELECT_TABLES_SQL = f"""
WITH sel AS (
  SELECT DISTINCT table_schema, table_name FROM sync_state
  UNION ALL SELECT 'finance', NULL
)
SELECT DISTINCT t.table_catalog, t.table_schema, t.table_name, t.table_type, t.total_rows
FROM catalog_tables t
WHERE t.table_type = 'BASE TABLE' AND NOT t.deleted
  AND EXISTS (SELECT 1 FROM sel s WHERE s.table_schema = t.table_schema
                AND (s.table_name IS NULL OR s.table_name = t.table_name))
"""


def classify_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: nested types, time columns, a usable primary key, fitness for incremental sync."""
    return cat.classify_tables(_t(spark, folder, "catalog_columns"), _t(spark, folder, "key_usage"))


_PK_TABLES = f"""
SELECT DISTINCT k.table_catalog, k.table_schema, k.table_name
FROM key_usage k
JOIN (SELECT DISTINCT {TID}, column_name FROM catalog_columns) c
  USING (table_catalog, table_schema, table_name, column_name)
WHERE k.constraint_type = 'PRIMARY KEY'
"""

CLASSIFY_TABLES_SQL = f"""
WITH f AS (
  SELECT {TID},
         bool_or(data_type LIKE 'STRUCT%' OR data_type LIKE 'ARRAY%') AS has_nested,
         bool_or(data_type IN ('TIMESTAMP', 'DATETIME')) AS ts_present
  FROM catalog_columns GROUP BY ALL
), k AS ({_PK_TABLES})
SELECT f.table_catalog, f.table_schema, f.table_name, f.has_nested, f.ts_present,
       k.table_name IS NOT NULL AS has_key, 'parquet' AS export_type,
       (k.table_name IS NOT NULL) AND f.ts_present AS incremental
FROM f LEFT JOIN k USING (table_catalog, table_schema, table_name)
"""


def pick_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """One cursor column per table: its time-typed column with the lowest position."""
    return cat.pick_cursor(_t(spark, folder, "catalog_columns"))


_CURSOR = f"""
SELECT {TID}, first(column_name ORDER BY ordinal_position, column_name) AS ts_column
FROM catalog_columns WHERE data_type IN ('TIMESTAMP', 'DATETIME') GROUP BY ALL
"""

PICK_CURSOR_SQL = _CURSOR

_KEYS = f"""
SELECT k.table_catalog, k.table_schema, k.table_name,
       list(k.column_name ORDER BY k.ordinal_position, k.column_name) AS key_columns
FROM (SELECT DISTINCT {TID}, column_name, ordinal_position FROM key_usage
      WHERE constraint_type = 'PRIMARY KEY') k
JOIN (SELECT DISTINCT {TID}, column_name FROM catalog_columns) c
  USING (table_catalog, table_schema, table_name, column_name)
GROUP BY ALL
"""


def discover_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each base table's primary-key columns and cursor column; both NULL unless both exist."""
    return cat.discover_keys(
        _t(spark, folder, "catalog_tables"), _t(spark, folder, "catalog_columns"), _t(spark, folder, "key_usage")
    )


DISCOVER_KEYS_SQL = f"""
WITH bt AS (SELECT DISTINCT {TID} FROM catalog_tables WHERE table_type = 'BASE TABLE'),
     pk AS ({_KEYS}), cur AS ({_CURSOR})
SELECT bt.table_catalog, bt.table_schema, bt.table_name,
       CASE WHEN pk.key_columns IS NOT NULL AND cur.ts_column IS NOT NULL THEN cur.ts_column END AS ts_column,
       CASE WHEN pk.key_columns IS NOT NULL AND cur.ts_column IS NOT NULL THEN pk.key_columns END AS key_columns
FROM bt LEFT JOIN pk USING (table_catalog, table_schema, table_name)
        LEFT JOIN cur USING (table_catalog, table_schema, table_name)
"""


def build_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The migration state: one row per undeleted base table with columns, key, cursor and flags."""
    return cat.build_manifest(
        _t(spark, folder, "catalog_tables"), _t(spark, folder, "catalog_columns"), _t(spark, folder, "key_usage")
    )


BUILD_MANIFEST_SQL = f"""
WITH bt AS (SELECT DISTINCT {TID} FROM catalog_tables WHERE table_type = 'BASE TABLE' AND NOT deleted),
     cl AS ({_list_sql('')}), pk AS ({_KEYS}), cur AS ({_CURSOR})
SELECT bt.table_catalog, bt.table_schema, bt.table_name, cl.table_columns,
       'parquet' AS export_type, false AS copy_done, TIMESTAMP '1970-01-01 00:00:00' AS last_export_date,
       CASE WHEN pk.key_columns IS NOT NULL AND cur.ts_column IS NOT NULL THEN cur.ts_column END AS ts_column,
       CASE WHEN pk.key_columns IS NOT NULL AND cur.ts_column IS NOT NULL THEN pk.key_columns END AS key_columns,
       pk.key_columns IS NOT NULL AND cur.ts_column IS NOT NULL AS incremental
FROM bt JOIN cl USING (table_catalog, table_schema, table_name)
        LEFT JOIN pk USING (table_catalog, table_schema, table_name)
        LEFT JOIN cur USING (table_catalog, table_schema, table_name)
"""


def audit_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Each source table's row count joined to its ordered column list."""
    return cat.audit_tables(_t(spark, folder, "catalog_tables"), _t(spark, folder, "catalog_columns"))


AUDIT_TABLES_SQL = f"""
SELECT t.table_catalog, t.table_schema, t.table_name, t.total_rows, cl.table_columns
FROM (SELECT DISTINCT {TID}, total_rows FROM catalog_tables) t
JOIN ({_list_sql('')}) cl USING (table_catalog, table_schema, table_name)
"""


def distinct_objects(spark: SparkSession, folder: str, schema: str = "finance") -> DataFrame:
    """The distinct source schemas, and the distinct tables of ``schema``."""
    return cat.distinct_objects(_t(spark, folder, "catalog_tables"), schema)


DISTINCT_OBJECTS_SQL = """
SELECT DISTINCT 'schema' AS level, table_schema, CAST(NULL AS VARCHAR) AS table_name FROM catalog_tables
UNION ALL
SELECT DISTINCT 'table' AS level, table_schema, table_name FROM catalog_tables WHERE table_schema = 'finance'
"""


def union_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Source and target table listings stacked by column name, duplicates kept."""
    return cat.source_and_target_listing(_t(spark, folder, "catalog_tables"), _t(spark, folder, "target_tables"))


UNION_CATALOGS_SQL = """
SELECT 'source' AS side, table_schema, table_name, table_type, total_rows,
       creation_time AS created, total_logical_bytes AS bytes FROM catalog_tables
UNION ALL
SELECT 'target' AS side, table_schema, table_name, table_type, row_count AS total_rows, created, bytes
FROM target_tables
"""


def expand_column_list(spark: SparkSession, folder: str) -> DataFrame:
    """Each state row's column list as one row per column, numbered, with the cursor marked."""
    return cat.expand_column_list(_t(spark, folder, "sync_state"))


_PIECES = f"""
WITH s AS (SELECT *, string_split(table_columns, ',') AS parts FROM (SELECT DISTINCT * FROM sync_state))
SELECT {TID}, CAST(unnest(generate_series(1, len(parts))) AS INTEGER) AS position,
       unnest(parts) AS column_name, ts_column
FROM s
"""
EXPAND_COLUMN_LIST_SQL = f"""
SELECT {TID}, position, column_name, coalesce(column_name = ts_column, false) AS is_cursor
FROM ({_PIECES})
"""


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Columns added to or dropped from the source since each table's manifest was frozen."""
    return cat.schema_drift(_t(spark, folder, "sync_state"), _t(spark, folder, "catalog_columns"))


SCHEMA_DRIFT_REPORT_SQL = f"""
WITH st AS (SELECT DISTINCT {TID}, table_columns FROM sync_state),
     m AS (SELECT DISTINCT {TID}, unnest(string_split(table_columns, ',')) AS column_name FROM st),
     c AS (SELECT DISTINCT c.table_catalog, c.table_schema, c.table_name, c.column_name FROM catalog_columns c
           WHERE EXISTS (SELECT 1 FROM st WHERE st.table_catalog = c.table_catalog
                         AND st.table_schema = c.table_schema AND st.table_name = c.table_name)),
     ct AS (SELECT DISTINCT {TID} FROM c)
SELECT {TID}, column_name, 'added' AS kind FROM c
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.table_catalog = c.table_catalog AND m.table_schema = c.table_schema
                  AND m.table_name = c.table_name AND m.column_name = c.column_name)
UNION ALL
SELECT {TID}, column_name, 'dropped' AS kind FROM m
WHERE EXISTS (SELECT 1 FROM ct WHERE ct.table_catalog = m.table_catalog AND ct.table_schema = m.table_schema
              AND ct.table_name = m.table_name)
  AND NOT EXISTS (SELECT 1 FROM c WHERE m.table_catalog = c.table_catalog AND m.table_schema = c.table_schema
                  AND m.table_name = c.table_name AND m.column_name = c.column_name)
"""


def map_types(spark: SparkSession, folder: str) -> DataFrame:
    """Each source column's type and the Spark type its target column will use."""
    return ftypes.map_types(_t(spark, folder, "catalog_columns"))


def target_ddl(spark: SparkSession, folder: str) -> DataFrame:
    """One idempotent CREATE TABLE statement per undeleted source base table."""
    return ftypes.target_ddl(_t(spark, folder, "catalog_tables"), _t(spark, folder, "catalog_columns"))


def rewrite_table_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Each view's SQL with table references turned into source() and ref() placeholders."""
    return sqltext.view_sql(_t(spark, folder, "catalog_tables"))


def view_references(spark: SparkSession, folder: str) -> DataFrame:
    """Lineage edges from each view to the tables and models its SQL reads."""
    return sqltext.view_references(_t(spark, folder, "catalog_tables"))

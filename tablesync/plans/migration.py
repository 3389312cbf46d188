"""Initial-migration jobs: migrate the selected tables, resume an interrupted migration, create targets.

Inputs: the source catalog (``catalog_tables``, ``catalog_columns``, ``key_usage``), the control table
``sync_state``, the target catalog ``target_tables`` and the data of ``finance.ledger_entries``
(``base_rows``), the one source table whose rows these inputs carry. Other selected tables have no rows
to read and stay pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.types import target_ddl
from tablesync.plans.migrate import migrate, resumable_tables
from tablesync.session import new_workspace, use_utc
from tablesync.sources.store import SyncStore, state_from_control
from tablesync.sources.tables import load_table
from tablesync.sources.target import create_tables

LEDGER = ("finance", "ledger_entries")


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [load_table(spark, folder, n) for n in names]


def _sources(spark: SparkSession, folder: str):
    base = load_table(spark, folder, "base_rows")

    def resolve(schema: str, table: str) -> DataFrame | None:
        return base if (schema, table) == LEDGER else None

    return resolve


def migrate_tables(spark: SparkSession, folder: str, schema: str = "finance") -> DataFrame:
    """Migrate every table of ``schema``: manifest, export, load, history and watermarks.

    Returns the resulting state of the selected tables (without folder names).
    """
    tables, columns, keys = _t(spark, folder, "catalog_tables", "catalog_columns", "key_usage")
    store = SyncStore(new_workspace(spark, "migrate"))
    selection = spark.createDataFrame([(schema, None)], "table_schema string, table_name string")
    state = migrate(spark, store, tables, columns, keys, selection, _sources(spark, folder))
    return state.drop("target_path", "target_parts", "streams")


def resume_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Restart an interrupted migration from the stored state: copied tables are skipped.

    Returns the tables the rerun copies: those whose every state row is uncopied and that the
    catalog lists as undeleted base tables.
    """
    tables, columns, keys, control = _t(spark, folder, "catalog_tables", "catalog_columns", "key_usage", "sync_state")
    todo = resumable_tables(control, tables)
    store = SyncStore(new_workspace(spark, "resume"))
    store.write_state(state_from_control(control), 0)
    selection = todo.select("table_schema", "table_name")
    migrate(spark, store, tables, columns, keys, selection, _sources(spark, folder))
    return todo


RESUME_MIGRATION_SQL = """
SELECT s.table_schema, s.table_name
FROM (SELECT table_schema, table_name FROM sync_state GROUP BY ALL HAVING bool_and(copy_done = 'N')) s
WHERE EXISTS (SELECT 1 FROM catalog_tables c WHERE c.table_schema = s.table_schema AND c.table_name = s.table_name
              AND c.table_type = 'BASE TABLE' AND NOT c.deleted)
"""


def create_target_tables(spark: SparkSession, folder: str, database_prefix: str = "") -> DataFrame:
    """Create each selected base table in the Spark catalog unless the target already has it.

    Selected tables are the state's pairs that the catalog lists as base tables. A table the target
    catalog holds under the folded name is left alone; the others are created from their DDL, with
    their folder under this run's workspace. Tables already in the Spark catalog are skipped, so
    running it again creates nothing.
    """
    state, tables, columns, targets = _t(spark, folder, "sync_state", "catalog_tables", "catalog_columns", "target_tables")
    base = tables.where(F.col("table_type") == "BASE TABLE").select("table_schema", "table_name").distinct()
    selected = state.select("table_schema", "table_name").distinct().join(base, ["table_schema", "table_name"], "left_semi")
    existing = targets.select(F.upper("table_schema").alias("_s"), F.upper("table_name").alias("_t"), F.lit(True).alias("_p")).distinct()
    result = selected.join(
        existing, (F.upper(F.col("table_schema")) == F.col("_s")) & (F.upper(F.col("table_name")) == F.col("_t")), "left"
    ).select("table_schema", "table_name", F.coalesce(F.col("_p"), F.lit(False)).alias("already_present"))
    ddl = target_ddl(tables.join(result.where(~F.col("already_present")), ["table_schema", "table_name"], "left_semi"), columns)
    rows = [(r["table_schema"], r["table_name"], r["ddl"]) for r in ddl.orderBy("table_schema", "table_name").collect()]
    if database_prefix:
        rows = [(database_prefix + s, t, d.replace(f"`{s}`.", f"`{database_prefix + s}`.", 1)) for s, t, d in rows]
    root = new_workspace(spark, "target-tables")
    create_tables(spark, rows, root)
    return result


CREATE_TARGET_TABLES_SQL = """
SELECT DISTINCT s.table_schema, s.table_name,
       EXISTS (SELECT 1 FROM target_tables t WHERE upper(t.table_schema) = upper(s.table_schema)
               AND upper(t.table_name) = upper(s.table_name)) AS already_present
FROM sync_state s
WHERE EXISTS (SELECT 1 FROM catalog_tables c WHERE c.table_schema = s.table_schema AND c.table_name = s.table_name
              AND c.table_type = 'BASE TABLE')
"""

"""Catalog analysis: inventories, selection, keys and cursors, manifests and column lists.

Every function takes catalog relations as DataFrames (``catalog_tables``, ``catalog_columns``,
``key_usage``, ``sync_state``) and returns a DataFrame. Catalog rows may repeat; repeated rows are
copies and count once. Names are matched exactly unless a function says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators.names import TID, is_base_table

EPOCH = "1970-01-01 00:00:00"
TIME_TYPES = ("TIMESTAMP", "DATETIME")


def _ordered_list(position: str, name: str) -> Column:
    pairs = F.array_sort(F.collect_set(F.struct(F.col(position).alias("pos"), F.col(name).alias("name"))))
    return F.transform(pairs, lambda p: p["name"])


def table_inventory(catalog_tables: DataFrame) -> DataFrame:
    """Every table and view of the source with its type and row count; repeated rows count once."""
    return catalog_tables.select(*TID, "table_type", "total_rows").distinct()


def column_inventory(catalog_columns: DataFrame, catalog_tables: DataFrame) -> DataFrame:
    """One row per column of the listed tables, with its position, nullability and source type.

    Columns of tables the table listing does not hold (dropped after it was read) are left out.
    """
    listed = catalog_tables.select(*TID).distinct()
    return (
        catalog_columns.join(listed, TID, "left_semi")
        .select(
            *TID,
            "column_name",
            "ordinal_position",
            (F.col("is_nullable") == "YES").alias("is_nullable"),
            "data_type",
        )
        .distinct()
    )


def column_list(catalog_columns: DataFrame, prefix: str = "", keys: Sequence[str] = TID) -> DataFrame:
    """Each table's distinct column names, optionally prefixed, joined by ',' in ordinal order.

    The names of one table are gathered into one row; the group is bounded by the table's width.
    """
    names = _ordered_list("ordinal_position", "column_name")
    if prefix:
        names = F.transform(names, lambda n: F.concat(F.lit(prefix), n))
    return catalog_columns.groupBy(*keys).agg(F.array_join(names, ",").alias("table_columns"))


def select_tables(inventory: DataFrame, selection: DataFrame) -> DataFrame:
    """Keep the chosen, undeleted base tables; a selection row with a NULL table chooses its schema.

    ``inventory`` is a table listing with ``table_type`` and ``deleted``; ``selection`` has
    ``table_schema`` and ``table_name``. Views and other object types drop out even
    when chosen, because only base tables hold data to copy.
    """
    # Single tables and whole schemas are matched apart, so each join has its full key.
    tables = selection.where(F.col("table_name").isNotNull()).select("table_schema", "table_name").distinct()
    schemas = selection.where(F.col("table_name").isNull()).select("table_schema").distinct()
    chosen = (
        inventory.join(tables.withColumn("_table", F.lit(True)), ["table_schema", "table_name"], "left")
        .join(schemas.withColumn("_schema", F.lit(True)), "table_schema", "left")
        .where(F.col("_table").isNotNull() | F.col("_schema").isNotNull())
    )
    return chosen.where(is_base_table()).select(*TID, "table_type", "total_rows").distinct()


def primary_key_columns(catalog_columns: DataFrame, key_usage: DataFrame) -> DataFrame:
    """``tid, key_columns``: primary-key columns that still exist in the table, in key order.

    A stale key entry naming a column the table no longer has is ignored.
    """
    existing = catalog_columns.select(*TID, "column_name").distinct()
    pk = (
        key_usage.where(F.col("constraint_type") == "PRIMARY KEY")
        .select(*TID, "column_name", "ordinal_position")
        .join(existing, TID + ["column_name"], "left_semi")
    )
    return pk.groupBy(*TID).agg(_ordered_list("ordinal_position", "column_name").alias("key_columns"))


def pick_cursor(catalog_columns: DataFrame) -> DataFrame:
    """``tid, ts_column``: the time-typed column with the lowest ordinal position, per table."""
    candidates = catalog_columns.where(F.col("data_type").isin(*TIME_TYPES))
    first = F.min(F.struct(F.col("ordinal_position"), F.col("column_name")))
    return candidates.groupBy(*TID).agg(first["column_name"].alias("ts_column"))


def classify_tables(catalog_columns: DataFrame, key_usage: DataFrame) -> DataFrame:
    """Flag each table for nested types, time columns and a usable primary key.

    A table is fit for incremental sync when it has both a primary key and a time column.
    """
    dt = F.col("data_type")
    flags = catalog_columns.groupBy(*TID).agg(
        F.bool_or(dt.startswith("STRUCT") | dt.startswith("ARRAY")).alias("has_nested"),
        F.bool_or(dt.isin(*TIME_TYPES)).alias("ts_present"),
    )
    keyed = primary_key_columns(catalog_columns, key_usage).select(*TID, F.lit(True).alias("_has_key"))
    return (
        flags.join(keyed, TID, "left")
        .select(
            *TID,
            "has_nested",
            "ts_present",
            F.coalesce(F.col("_has_key"), F.lit(False)).alias("has_key"),
            F.lit("parquet").alias("export_type"),
        )
        .withColumn("incremental", F.col("has_key") & F.col("ts_present"))
    )


def discover_keys(catalog_tables: DataFrame, catalog_columns: DataFrame, key_usage: DataFrame) -> DataFrame:
    """``tid, ts_column, key_columns`` for every base table; both NULL unless both exist."""
    tables = catalog_tables.where(F.col("table_type") == "BASE TABLE").select(*TID).distinct()
    keys = primary_key_columns(catalog_columns, key_usage)
    cursors = pick_cursor(catalog_columns)
    both = F.col("key_columns").isNotNull() & F.col("ts_column").isNotNull()
    return (
        tables.join(keys, TID, "left")
        .join(cursors, TID, "left")
        .select(
            *TID,
            F.when(both, F.col("ts_column")).alias("ts_column"),
            F.when(both, F.col("key_columns")).alias("key_columns"),
        )
    )


def build_manifest(catalog_tables: DataFrame, catalog_columns: DataFrame, key_usage: DataFrame) -> DataFrame:
    """The migration state: one row per undeleted base table that has columns.

    Each row holds the ordered column list frozen now, the key and cursor from ``discover_keys``, the
    export format, ``copy_done`` false and the epoch watermark.
    """
    tables = catalog_tables.where(is_base_table()).select(*TID).distinct()
    cols = column_list(catalog_columns)
    keys = discover_keys(catalog_tables, catalog_columns, key_usage)
    return (
        tables.join(cols, TID, "inner")
        .join(keys, TID, "left")
        .select(
            *TID,
            "table_columns",
            F.lit("parquet").alias("export_type"),
            F.lit(False).alias("copy_done"),
            F.lit(EPOCH).cast(T.TimestampNTZType()).alias("last_export_date"),
            "ts_column",
            "key_columns",
            (F.col("key_columns").isNotNull() & F.col("ts_column").isNotNull()).alias("incremental"),
        )
    )


def audit_tables(catalog_tables: DataFrame, catalog_columns: DataFrame, base_only: bool = False) -> DataFrame:
    """Each table's row count joined to its ordered column list, for tables in both relations.

    With ``base_only`` only undeleted base tables are kept, which is what the source audit saves.
    """
    tables = catalog_tables
    if base_only:
        tables = tables.where(is_base_table())
    counts = tables.select(*TID, "total_rows").distinct()
    return counts.join(column_list(catalog_columns), TID, "inner").select(*TID, "total_rows", "table_columns")


def distinct_objects(catalog_tables: DataFrame, schema: str | None = None) -> DataFrame:
    """``level, table_schema, table_name``: the distinct schemas, and the tables of one schema."""
    schemas = catalog_tables.select(
        F.lit("schema").alias("level"), "table_schema", F.lit(None).cast("string").alias("table_name")
    ).distinct()
    if schema is None:
        return schemas
    tables = (
        catalog_tables.where(F.col("table_schema") == F.lit(schema))
        .select(F.lit("table").alias("level"), "table_schema", "table_name")
        .distinct()
    )
    return schemas.unionByName(tables)


def union_catalogs(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack listings by column name, keeping duplicates and filling missing columns with NULL."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def source_and_target_listing(catalog_tables: DataFrame, target_tables: DataFrame) -> DataFrame:
    """Source and target table listings in one shape, tagged by side."""
    source = catalog_tables.select(
        F.lit("source").alias("side"),
        "table_schema",
        "table_name",
        "table_type",
        "total_rows",
        F.col("creation_time").alias("created"),
        F.col("total_logical_bytes").alias("bytes"),
    )
    target = target_tables.select(
        F.lit("target").alias("side"),
        "table_schema",
        "table_name",
        "table_type",
        F.col("row_count").alias("total_rows"),
        "created",
        "bytes",
    )
    return union_catalogs([source, target])


def expand_column_list(state: DataFrame) -> DataFrame:
    """One row per piece of each distinct state row's comma list, numbered from 1, cursor marked."""
    rows = state.distinct()
    exploded = rows.select(
        *TID,
        "ts_column",
        F.posexplode(F.split(F.col("table_columns"), ",", -1)).alias("pos", "column_name"),
    )
    return exploded.select(
        *TID,
        (F.col("pos") + 1).cast("int").alias("position"),
        "column_name",
        F.coalesce(F.col("column_name") == F.col("ts_column"), F.lit(False)).alias("is_cursor"),
    )


def schema_drift(state: DataFrame, catalog_columns: DataFrame) -> DataFrame:
    """Columns added to or dropped from the source since each table's manifest was frozen.

    'added' columns are silently ignored by later syncs; 'dropped' ones make loads fail. Tables the
    column catalog no longer lists are left out.
    """
    manifest = (
        state.select(*TID, F.explode(F.split(F.col("table_columns"), ",", -1)).alias("column_name"))
        .distinct()
    )
    current = catalog_columns.select(*TID, "column_name").distinct()
    tracked = state.select(*TID).distinct()
    current = current.join(tracked, TID, "left_semi")
    manifest = manifest.join(current.select(*TID).distinct(), TID, "left_semi")
    added = current.join(manifest, TID + ["column_name"], "left_anti").withColumn("kind", F.lit("added"))
    dropped = manifest.join(current, TID + ["column_name"], "left_anti").withColumn("kind", F.lit("dropped"))
    return added.unionByName(dropped)

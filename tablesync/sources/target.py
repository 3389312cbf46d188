"""Target tables: creation in the Spark catalog, clustered writes, versions and saved snapshots."""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def save_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` (overwrite, never append) and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_version(df: DataFrame, table_root: str, version: int) -> str:
    """Write a new version of a target table into a folder of its own; older versions stay readable."""
    path = version_folder(table_root, version)
    df.write.parquet(path)
    return path


def version_folder(table_root: str, version: int) -> str:
    """A new folder for one write of a version. A retry gets another one, so no write replaces files."""
    return f"{table_root.rstrip('/')}/v{version:06d}-{uuid.uuid4().hex[:12]}"


def write_clustered(
    df: DataFrame,
    path: str,
    layout_column: str | None,
    max_records_per_file: int | None = 1_000_000,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Write ``df`` with files grouped by the date of ``layout_column``, NULL dates in their own folder.

    This replaces the source's partitioning by a date-partitioned layout. Rows are range-partitioned on
    (date, ``layout_column``, row hash) before the write, so each task holds a contiguous run of dates
    and the file count stays near one per task plus one per date, instead of one per task and date.
    The row hash splits a date (or a single instant) that holds a large share of the rows over several
    tasks. Inside each task rows are sorted by time, which keeps per-file min/max statistics tight for
    time filters. Returns the rows read back in the original column order and types.

    Without a ``layout_column`` (a source partitioned by ingestion time has none) the rows get a column
    ``loaded_at`` with the time of this load, and its date is the layout.
    """
    if layout_column is None:
        df = df.withColumn("loaded_at", F.lit(loaded_at or dt.datetime.now(dt.timezone.utc)).cast("timestamp"))
        layout_column = "loaded_at"
    part = "_layout_date"
    ts = F.col(f"`{layout_column}`")
    hashable = [F.col(f"`{f.name}`") for f in df.schema.fields if _hashable(f.dataType)]
    spread = F.xxhash64(*hashable) if hashable else F.lit(0)
    (
        df.withColumn(part, F.to_date(ts))
        .repartitionByRange(F.col(part), ts, spread)
        .sortWithinPartitions(part, ts)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file or 0)
        .partitionBy(part)
        .parquet(path)
    )
    layout = T.StructType(df.schema.fields + [T.StructField(part, T.DateType())])
    back = df.sparkSession.read.schema(layout).parquet(path)
    return back.select(*[F.col(f"`{f.name}`") for f in df.schema.fields])


def _hashable(data_type: T.DataType) -> bool:
    if isinstance(data_type, (T.MapType, T.VariantType)):
        return False
    if isinstance(data_type, T.ArrayType):
        return _hashable(data_type.elementType)
    if isinstance(data_type, T.StructType):
        return all(_hashable(f.dataType) for f in data_type.fields)
    return True


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database.replace('`', '``')}` LOCATION '{location}'")


def create_tables(spark: SparkSession, ddl_rows: list[tuple[str, str, str]], root: str, parallelism: int = 16) -> list[str]:
    """Run each ``(schema, table, ddl)`` with a location under ``root``; existing tables are untouched.

    The statements are catalog operations, one per table, so they are issued from the driver, ``parallelism``
    at a time; the list is bounded by the number of selected tables, not by their data. Of names that differ
    only in case the first is created.
    """
    first = {(row[0].lower(), row[1].lower()): row for row in reversed(ddl_rows)}
    rows = [row for row in ddl_rows if first[row[0].lower(), row[1].lower()] is row]

    def create(row: tuple[str, str, str]) -> str | None:
        schema, table, ddl = row
        if spark.catalog.tableExists(f"`{schema.replace('`', '``')}`.`{table.replace('`', '``')}`"):
            return None
        spark.sql(f"{ddl} LOCATION '{root}/{schema}/{table}'")
        return f"{schema}.{table}"

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(lambda schema: create_database(spark, schema, f"{root}/{schema}"), sorted({row[0] for row in rows})))
        return [name for name in pool.map(create, rows) if name]

"""The Parquet stage between source and target.

Layout: ``<stage>/<schema>/<table>/<batch>/part-*.parquet``, one folder per batch. A full export is
named ``<table>-FULL-<batch id>``; an increment is named after the watermark it was exported past,
``<table>-INC-<YYYY-MM-DDTHH-MM-SS.ffffff>`` (no ':' so any Hadoop file system accepts it). Writing a
batch overwrites only its own folder, so a retry leaves the same content.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators.state import filter_since


def table_dir(stage: str, schema: str, table: str) -> str:
    return f"{stage.rstrip('/')}/{schema}/{table}"


def snapshot_batch_name(table: str, batch_id: int) -> str:
    return f"{table}-FULL-{batch_id:06d}"


def increment_batch_name(table: str, watermark: dt.datetime) -> str:
    return f"{table}-INC-{watermark:%Y-%m-%dT%H-%M-%S.%f}"


def write_batch(df: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Write one batch folder, replacing only that folder."""
    writer = df.write.mode("overwrite")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def export_full(df: DataFrame, stage: str, schema: str, table: str, batch_id: int) -> str:
    """Write a whole table to the stage as one batch; returns the batch folder."""
    path = f"{table_dir(stage, schema, table)}/{snapshot_batch_name(table, batch_id)}"
    write_batch(df, path)
    return path


def export_incremental(
    df: DataFrame,
    ts_column: str,
    watermark: dt.datetime,
    stage: str,
    schema: str,
    table: str,
    drop: tuple[str, ...] = (),
) -> tuple[str | None, dict]:
    """Stage the rows past the watermark as a batch named after it.

    Returns ``(folder, metrics)`` where metrics hold ``rows`` and ``max_cursor`` observed during the
    write. When no row qualifies nothing is written and the folder is None.
    """
    delta = filter_since(df, ts_column, watermark)
    if drop:
        delta = delta.drop(*drop)
    if delta.isEmpty():
        return None, {"rows": 0, "max_cursor": None}
    path = f"{table_dir(stage, schema, table)}/{increment_batch_name(table, watermark)}"
    obs = Observation()
    observed = delta.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col(ts_column)).cast(T.TimestampNTZType()).alias("max_cursor"),
    )
    write_batch(observed, path)
    return path, obs.get


def scan_stage(
    spark: SparkSession, stage: str, schema: str, table: str, batch_glob: str = "*", read_schema=None
) -> DataFrame:
    """Read the batches of a table whose folder names match a glob: one increment, or all of them."""
    reader = spark.read
    if read_schema is not None:
        reader = reader.schema(read_schema)
    return reader.parquet(f"{table_dir(stage, schema, table)}/{batch_glob}")


#: Types that a column may change to without losing a value, by the earlier type.
_WIDER = {
    "tinyint": {"smallint", "int", "bigint"},
    "smallint": {"int", "bigint"},
    "int": {"bigint", "double"},
    "float": {"double"},
    "date": {"timestamp_ntz"},
}


def merged_schema(schemas: Iterable[T.StructType]) -> T.StructType:
    """The columns of all ``schemas`` in order of appearance, each in its widest type.

    Raises ValueError, naming the column, if no type holds the values of two batches.
    """
    found: dict[str, T.StructField] = {}
    for field in (f for schema in schemas for f in schema.fields):
        known = found.setdefault(field.name.lower(), field)
        old, new = known.dataType, field.dataType
        if isinstance(old, T.DecimalType) and isinstance(new, T.DecimalType):
            scale = max(old.scale, new.scale)
            digits = max(old.precision - old.scale, new.precision - new.scale) + scale
            if digits <= 38:
                found[field.name.lower()] = T.StructField(known.name, T.DecimalType(digits, scale))
                continue
        if old == new or old.simpleString() in _WIDER.get(new.simpleString(), ()):
            continue
        if new.simpleString() not in _WIDER.get(old.simpleString(), ()):
            raise ValueError(f"column {known.name} is {old.simpleString()} in one batch and {new.simpleString()} in another")
        found[field.name.lower()] = T.StructField(known.name, new)
    return T.StructType(list(found.values()))


def scan_batches(spark: SparkSession, batches: list[str], expected: T.StructType | None = None) -> DataFrame:
    """All staged batches as one table, although some lack columns that the source gained or lost meanwhile.

    A column that a batch lacks is NULL there. ``expected`` columns come first and are there in any case.
    Only the batches' footers are read to learn their columns.
    """
    schema = merged_schema([*([expected] if expected else []), *(spark.read.parquet(b).schema for b in batches)])
    return spark.read.schema(schema).parquet(*batches)


def stage_files(spark: SparkSession, stage: str, schema: str, table: str, regex: str) -> DataFrame:
    """``file_name, length``: staged Parquet files of a table whose path matches a regex.

    The listing reads file metadata only; no row is read. No match gives no rows, and the caller
    then skips the table.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(table_dir(stage, schema, table))
        .select(F.col("path").alias("file_name"), "length")
    )
    return listing.where(F.col("file_name").rlike(regex))


def staged_rows_matching(staged: DataFrame, table: str, watermark_text: str, file_col: str = "file_name") -> DataFrame:
    """Rows of a staged-row listing that came from the one increment named after ``watermark_text``."""
    return staged.where(F.col(file_col).contains(f"{table}-INC-{watermark_text}-"))


def staged_files_matching(staged: DataFrame, regex: str, file_col: str = "file_name") -> DataFrame:
    """Distinct staged file names of a staged-row listing whose whole name matches a regex."""
    return staged.select(file_col).distinct().where(F.col(file_col).rlike(f"^(?:{regex})$"))

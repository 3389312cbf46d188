"""Reading the named input tables of a migration from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def parquet_schema(spark: SparkSession, folder: str, name: str):
    """The schema of a named table, read from the Parquet footer only."""
    return load_table(spark, folder, name).schema

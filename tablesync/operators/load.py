"""Bulk-load checks: per-file counts of rows parsed, loaded and failing conversion."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conversion_failed(df: DataFrame, target_schema: T.StructType) -> Column:
    """True for a row holding a value that cannot be converted to its target column's type."""
    present = {f.name.lower(): f for f in df.schema.fields}
    checks = []
    for f in target_schema.fields:
        src = present.get(f.name.lower())
        if src is None or src.dataType == f.dataType:
            continue
        c = F.col(f"`{src.name}`")
        checks.append(c.isNotNull() & c.try_cast(f.dataType).isNull())
    return reduce(lambda a, b: a | b, checks, F.lit(False))


def load_metrics(df: DataFrame, target_schema: T.StructType, file_col: Column | str = "file_name") -> DataFrame:
    """``file_name, rows_parsed, rows_loaded, errors_seen`` per staged file of a bulk load."""
    file_name = F.col(file_col) if isinstance(file_col, str) else file_col
    failed = conversion_failed(df, target_schema)
    return (
        df.groupBy(file_name.alias("file_name"))
        .agg(F.count(F.lit(1)).alias("rows_parsed"), F.count_if(failed).alias("errors_seen"))
        .select("file_name", "rows_parsed", (F.col("rows_parsed") - F.col("errors_seen")).alias("rows_loaded"), "errors_seen")
    )

"""Storing nested columns as semi-structured values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nested_to_variant(df: DataFrame) -> DataFrame:
    """Struct, array and map columns become ``variant``; a NULL field is a JSON null inside the value,
    a NULL column stays SQL NULL, and every other column is unchanged and in place."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            c = F.to_variant_object(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)

"""Conforming staged rows to the target: column projection, cursor conversion and null tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKENS = ("NULL", "null")


def manifest_columns(table_columns: str) -> list[str]:
    """The frozen column list of a state row, in its stored order."""
    return [c for c in table_columns.split(",") if c != ""]


def conform_columns(
    df: DataFrame,
    columns: Sequence[str],
    ts_column: str | None = None,
    target_schema: T.StructType | None = None,
) -> DataFrame:
    """Project staged rows onto the manifest columns, in manifest order.

    Staged fields are picked by name; fields the stage lacks become typed NULLs (their target type,
    else string), and staged fields outside the manifest are dropped, as a sync ignores columns added
    after the manifest was frozen. The cursor becomes the zoneless UTC wall time of the same instant.
    With ``target_schema`` every other column is cast to its target type (ANSI casts fail on bad
    values).
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    target = {f.name.lower(): f.dataType for f in target_schema.fields} if target_schema else {}
    out = []
    for name in columns:
        key = name.lower()
        if key in present:
            col = F.col(f"`{present[key].name}`")
            if ts_column is not None and key == ts_column.lower():
                col = col.cast(T.TimestampNTZType())
            elif key in target and target[key] != present[key].dataType:
                col = col.cast(target[key])
        else:
            col = F.lit(None).cast(target.get(key, T.StringType()))
        out.append(col.alias(name))
    return df.select(*out)


def null_tokens(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Top-level string values exactly equal to a token become NULL; nested strings are untouched."""
    out = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            col = F.when(~col.isin(*tokens), col)
        out.append(col.alias(field.name))
    return df.select(*out)


def project_like(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep only the columns of ``schema``, in its order and with its types."""
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])

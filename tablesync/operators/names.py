"""Column-name constants and small predicates on catalog rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TID = ["table_catalog", "table_schema", "table_name"]
SCHEMA_TABLE = ["table_schema", "table_name"]


def is_base_table(deleted_matters: bool = True) -> Column:
    """Catalog rows of undeleted base tables; views and other object types never hold copied data."""
    cond = F.col("table_type") == F.lit("BASE TABLE")
    if deleted_matters:
        cond = cond & ~F.coalesce(F.col("deleted"), F.lit(False))
    return cond


def folded(col: str | Column) -> Column:
    """A name folded to upper case, the form the target catalog stores."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(c)


def no_cursor(col: str = "ts_column") -> Column:
    """True where a state row names no cursor column: NULL, '' or the placeholder 'N'."""
    c = F.col(col)
    return c.isNull() | (F.trim(c) == "") | (c == "N")

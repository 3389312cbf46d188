"""Table and column listings of a live Spark catalog, in the shape of the catalog tables.

The listings are catalog calls, one per database and table, bounded by the number of tables rather than
their data. Row counts are one Spark job over the union of one ``count`` per table; a count reads no
columns, only Parquet footers or row groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING = "table_catalog string, table_schema string, table_name string, table_type string"
COLUMNS = (
    "table_catalog string, table_schema string, table_name string, column_name string, "
    "ordinal_position int, is_nullable string, data_type string"
)


def _quoted(db: str, table: str) -> str:
    return f"`{db.replace('`', '``')}`.`{table.replace('`', '``')}`"


def spark_table_inventory(spark: SparkSession, databases: Sequence[str], count_rows: bool = True) -> DataFrame:
    """``table_catalog, table_schema, table_name, table_type, total_rows`` of the given databases.

    Views get a NULL count; base tables are counted in one job.
    """
    catalog = spark.catalog.currentCatalog()
    listed = []
    for db in databases:
        for t in spark.catalog.listTables(db):
            kind = "VIEW" if (t.tableType or "").upper() in ("VIEW", "TEMPORARY") else "BASE TABLE"
            listed.append((catalog, db, t.name, kind))
    listing = spark.createDataFrame(listed, LISTING)
    base = [(db, name) for _, db, name, kind in listed if kind == "BASE TABLE"]
    if not count_rows or not base:
        return listing.withColumn("total_rows", F.lit(None).cast("bigint"))
    counts = reduce(
        DataFrame.unionByName,
        [
            spark.table(_quoted(db, name)).agg(F.count(F.lit(1)).alias("total_rows")).select(
                F.lit(db).alias("table_schema"), F.lit(name).alias("table_name"), "total_rows"
            )
            for db, name in base
        ],
    )
    return listing.join(counts, ["table_schema", "table_name"], "left").select(
        "table_catalog", "table_schema", "table_name", "table_type", "total_rows"
    )


def spark_column_inventory(spark: SparkSession, databases: Sequence[str]) -> DataFrame:
    """One row per column of the given databases' tables, in the shape of ``catalog_columns``.

    ``data_type`` holds Spark's own type text, which the type mapping leaves as it is.
    """
    catalog = spark.catalog.currentCatalog()
    rows = []
    for db in databases:
        for t in spark.catalog.listTables(db):
            for pos, c in enumerate(spark.catalog.listColumns(_quoted(db, t.name)), start=1):
                rows.append((catalog, db, t.name, c.name, pos, "YES" if c.nullable else "NO", c.dataType))
    return spark.createDataFrame(rows, COLUMNS)

"""Targets that can be read by name, always in the version of the latest sync.

A target is a set of folders, of which a sync replaces some. A hidden partitioned table knows each folder as
a partition, and the published name is a view of the partitions that make up the current version. New folders
are added first, which no reader sees; replacing the view then switches all of them at once. So a sync adds
only what it has written, and one that fails leaves the published rows as they were.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import types as T

PART = "_part"
_OWNER = "tablesync.root"


def _quoted(*names: str) -> str:
    return ".".join(f"`{n.replace('`', '``')}`" for n in names)


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def published_root(spark: SparkSession, schema: str, table: str) -> str | None:
    """The ``root`` that ``schema.table`` was last published from, or None if it wasn't."""
    try:
        rows = spark.sql(f"SHOW TBLPROPERTIES {_quoted(schema, table)}").collect()
    except AnalysisException as exc:
        if exc.getCondition() not in ("TABLE_OR_VIEW_NOT_FOUND", "SCHEMA_NOT_FOUND"):
            raise
        return None
    return {r["key"]: r["value"] for r in rows}.get(_OWNER)


def publish(spark: SparkSession, root: str, schema: str, table: str, parts: Sequence[str], columns: T.StructType) -> None:
    """Make the rows in the folders ``parts`` readable as ``schema.table``, with the given ``columns``.

    ``root`` is the folder of the migration that owns the target. A table that has the name already, such as
    an empty one created from DDL, is renamed and keeps its data.
    """
    name = _quoted(schema, table)
    files = _quoted(schema, f"{table}__parts_{zlib.crc32(root.encode()):08x}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(schema)}")
    if not spark.catalog.tableExists(files):
        fields = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in columns.fields)
        location = _text(f"{root}/published/{schema}/{table}")
        spark.sql(f"CREATE TABLE {files} ({fields}, {PART} STRING) USING PARQUET PARTITIONED BY ({PART}) LOCATION {location}")
    held = {c.lower() for c in spark.table(files).columns}
    if added := [f for f in columns.fields if f.name.lower() not in held]:
        fields = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {files} ADD COLUMNS ({fields})")

    ids = {re.sub(r"[^\w-]+", ".", "/".join(p.rstrip("/").split("/")[-2:])): p for p in parts}
    known = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {files}").collect()}
    if new := [f"PARTITION ({PART} = {_text(i)}) LOCATION {_text(p)}" for i, p in ids.items() if i not in known]:
        spark.sql(f"ALTER TABLE {files} ADD IF NOT EXISTS {' '.join(new)}")
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"ALTER TABLE {name} RENAME TO {_quoted(schema, f'{table}__before_{zlib.crc32(root.encode()):08x}')}")
    current = f"{PART} IN ({', '.join(map(_text, ids))})" if ids else "false"
    selected = ", ".join(_quoted(f.name) for f in columns.fields)
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({_text(_OWNER)} = {_text(root)}) "
        f"AS SELECT {selected} FROM {files} WHERE {current}"
    )

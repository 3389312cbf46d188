"""Target tables in key-hash buckets, so that an upsert rewrites only the buckets its keys fall into.

Without a table format, a new version of a table is a new set of folders. Each bucket has a folder of its
own; a version lists one folder per bucket and reuses those that no changed key belongs to. Rows without
a key match nothing and are only ever added, so they lie in folders outside the buckets.

Bucket "3-8" holds the keys whose hash leaves 3 when divided by 8. Once it has grown too large, the next merge
that rewrites it splits it into "3-16" and "11-16", and the other buckets stay as they are. So a merge costs
as much in a large table as in a small one.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators.merge import CHANGE, any_null, change_counts, merge_changes
from tablesync.sources.target import version_folder

BUCKET = "_bucket"
ROWS_PER_BUCKET = 2_000_000
_FOLDER = re.compile(rf"/{BUCKET}=(\d+-\d+)$")


@dataclass(frozen=True)
class Merged:
    """A new version: the folder written, all folders of the table, and the observed counts."""

    path: str
    parts: list[str]
    counts: dict


def bucket_of(keys: Sequence[str], buckets: Collection[str]) -> Column:
    """The bucket of a row, one of ``buckets`` if it is there, or "none" for a row without a key.

    An empty bucket has no folder and may be missing from ``buckets``; its rows get the widest one around it.
    """
    key_hash = F.xxhash64(*[F.col(f"`{k}`") for k in keys])
    sizes = sorted({int(b.split("-")[1]) for b in buckets})
    names = {s: F.concat(F.pmod(key_hash, F.lit(s)).cast("string"), F.lit(f"-{s}")) for s in sizes}
    present = [F.when(names[s].isin(*[b for b in buckets if b.endswith(f"-{s}")]), names[s]) for s in reversed(sizes)]
    return F.when(any_null(keys), F.lit("none")).otherwise(F.coalesce(*present, names[sizes[0]]))


def split_bucket(bucket: str, rows: int, rows_per_bucket: int) -> list[str]:
    """The bucket itself, or the ones it splits into if it holds more than twice the rows it should."""
    number, size = map(int, bucket.split("-"))
    if rows <= 2 * rows_per_bucket:
        return [bucket]
    halves = (f"{number}-{2 * size}", f"{number + size}-{2 * size}")
    return [b for half in halves for b in split_bucket(half, rows // 2, rows_per_bucket)]


def read_target(spark: SparkSession, state: dict) -> DataFrame:
    """The current rows of the table that a state row describes."""
    return _read(spark, state, state["target_parts"] or [state["target_path"]])


def _read(spark: SparkSession, state: dict, parts: list[str]) -> DataFrame:
    # The last write has every column that the table has had so far; older folders may lack some.
    fields = [f for f in spark.read.parquet(state["target_path"]).schema.fields if f.name != BUCKET]
    reader = spark.read.schema(T.StructType(fields))
    return reader.parquet(*parts) if parts else spark.createDataFrame([], T.StructType(fields))


def touched_target(
    spark: SparkSession, state: dict, delta: DataFrame, keys: Sequence[str], rows_per_bucket: int
) -> tuple[DataFrame, list[str], list[str]]:
    """(rows that the delta can change, folders that stay as they are, the buckets from now on)."""
    parts = state["target_parts"]
    if not parts:
        target = read_target(spark, state)
        count = max(target.count() // rows_per_bucket, 1)
        return target, [], [f"{i}-{count}" for i in range(count)]
    folders = {m[1]: part for part in parts if (m := _FOLDER.search(part))}
    buckets = list(folders) or ["0-1"]
    # At most one value per bucket.
    hit = {r[0] for r in delta.select(bucket_of(keys, buckets)).distinct().collect()}
    touched = [part for bucket, part in folders.items() if bucket in hit]
    target = _read(spark, state, touched)
    if touched:
        # Counting reads no column, only the row counts in the files' footers.
        bucket = F.regexp_extract("_metadata.file_path", rf"/{BUCKET}=(\d+-\d+)/", 1)
        for r in target.groupBy(bucket.alias(BUCKET)).count().collect():
            at = buckets.index(r[BUCKET])
            buckets[at : at + 1] = split_bucket(r[BUCKET], r["count"], rows_per_bucket)
    return target, [p for p in parts if p not in touched], buckets


def merge_into_buckets(
    spark: SparkSession,
    state: dict,
    delta: DataFrame,
    keys: Sequence[str],
    table_root: str,
    version: int,
    newer_only: Sequence[str] | None = None,
    metrics: Sequence[Column] = (),
    columns: T.StructType | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> Merged:
    """Upsert ``delta`` into the table of ``state`` and write the buckets it touches as a new version.

    ``columns`` adds columns that the table doesn't have yet. ``metrics`` are observed besides the change
    counts.
    """
    target, kept, buckets = touched_target(spark, state, delta, keys, rows_per_bucket)
    for f in columns.fields if columns else []:
        if f.name not in target.columns:
            target = target.withColumn(f.name, F.lit(None).cast(f.dataType))
    observed = Observation()
    merged = merge_changes(target, delta, keys, newer_only)
    merged = merged.observe(observed, *change_counts(), *metrics).drop(CHANGE).withColumn(BUCKET, bucket_of(keys, buckets))
    path = version_folder(table_root, version)
    merged.write.partitionBy(BUCKET).parquet(path)
    written = {f.rsplit("/", 1)[0] for f in spark.read.parquet(path).inputFiles()}
    return Merged(path, sorted(written) + kept, observed.get)

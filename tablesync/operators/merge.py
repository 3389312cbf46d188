"""Keyed upsert of a delta into a target, without a table format.

Plain Parquet has no ``MERGE``, so the upsert is one full join on the key that Catalyst plans:

* every target row is kept, or replaced by the delta row of its key;
* delta rows whose key the target lacks are inserted;
* delta rows with a NULL key never match and are always inserted.

The target is first split by ``split_matched``, so that only rows whose key the delta may hold are shuffled.

The delta must hold at most one row per non-NULL key; ``latest_per_key`` makes it so. It keeps the
newest version per key with a grouped aggregate, which is combined map-side, so a key that changes
millions of times is reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHANGE = "_change"
# At most 2 million rows of 64 slots each are broadcast.
KEY_SLOTS = 1 << 27


def _orderable(data_type: T.DataType) -> bool:
    if isinstance(data_type, (T.MapType, T.VariantType)):
        return False
    if isinstance(data_type, T.ArrayType):
        return _orderable(data_type.elementType)
    if isinstance(data_type, T.StructType):
        return all(_orderable(f.dataType) for f in data_type.fields)
    return True


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def any_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [_q(k).isNull() for k in keys])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the newest row per key; rows with a NULL key all pass through unchanged.

    Rows are ranked by ``order`` (greatest first, NULL lowest). Remaining ties are broken by the other
    orderable columns, so exact repeats collapse to one row and the choice is deterministic.

    The struct-valued buffer makes Spark plan a sort-based aggregate rather than a hash aggregate.
    It still runs partially before the shuffle, so each task ships one row per key it saw; the
    alternative of joining rows back to per-key maxima would shuffle every row of a hot key.
    """
    keyed = df.where(~any_null(keys))
    rest = [
        f.name
        for f in df.schema.fields
        if f.name not in keys and f.name not in order and _orderable(f.dataType)
    ]
    ranking = F.struct(*[_q(c) for c in list(order) + rest])
    value = F.struct(*[_q(c) for c in df.columns if c not in keys])
    newest = keyed.groupBy(*[_q(k) for k in keys]).agg(F.max_by(value, ranking).alias("_row"))
    # Keys come from the grouping, so that a reader of the keys alone doesn't carry the rows along.
    columns = [_q(c) if c in keys else F.col(f"_row.`{c}`") for c in df.columns]
    return newest.select(*columns).unionByName(without_key(df, keys))


def without_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that lack a key.

    As a constant, a single missing key shows the optimizer that a reader of keyed rows needs nothing from here,
    and a join can then use the partitions of the keyed rows as they are.
    """
    unkeyed = df.where(any_null(keys))
    if len(keys) == 1:
        (key,) = df.select(_q(keys[0])).schema.fields
        unkeyed = unkeyed.withColumn(key.name, F.lit(None).cast(key.dataType))
    return unkeyed


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types; absent ones become typed NULLs."""
    present = {f.name.lower(): f.name for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        name = present.get(f.name.lower())
        col = _q(name).cast(f.dataType) if name else F.lit(None).cast(f.dataType)
        cols.append(col.alias(f.name))
    return df.select(*cols)


def split_matched(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(matched, others)``: the target rows whose key may be in ``delta``, and those whose key surely isn't.

    The others need no join, so they needn't be shuffled. Keys are told apart by a hash of ``KEY_SLOTS`` values;
    the bits of the slots in use are broadcast, 64 to a row. A few rows whose key only shares a slot are matched too.
    """
    slot = F.pmod(F.xxhash64(*[_q(k) for k in keys]), F.lit(KEY_SLOTS))
    word, bit = F.shiftright(slot, 6), (slot % 64).cast("int")
    # The hash of a number depends on its type.
    named = align_to(delta, target.select(*[_q(k) for k in keys]).schema)
    in_use = named.where(~any_null(keys)).groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits")
    )
    marked = target.join(F.broadcast(in_use), word == F.col("_word"), "left")
    matched = ~any_null(keys) & F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return tuple(marked.where(rows).select(*[_q(c) for c in target.columns]) for rows in (matched, ~matched))


def merge_changes(
    target: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    newer_only: Sequence[str] | None = None,
    split: bool = True,
) -> DataFrame:
    """The merged rows, with the target's columns plus ``_change``: 'kept', 'updated' or 'inserted'.

    Every copy of a duplicated target key is replaced by the delta row, whole, so an update can set a
    column to NULL. Nothing is deleted. With ``newer_only`` (columns defining a version, compared in
    order), a target row is replaced only by a delta row whose version is not older than its own,
    NULL versions counting as oldest; matched delta rows that are older are dropped.

    The target is read twice: for the rows to join, told apart by ``split_matched``, and for all others, among
    them those without a key. Without ``split`` all rows with a key are joined; that suits a small target, and a
    delta that is costly to find twice.
    """
    if split:
        joined, others = split_matched(target, delta, keys)
    else:
        joined, others = target.where(~any_null(keys)), target.where(any_null(keys))
    cols = target.columns
    d = align_to(delta, target.schema)
    alias = {c: f"_d{i}" for i, c in enumerate(cols)}
    right = d.where(~any_null(keys)).select(*[_q(c).alias(alias[c]) for c in cols], F.lit(True).alias("_hit"))
    cond = reduce(lambda a, b: a & b, [_q(k) == F.col(alias[k]) for k in keys])
    # Rows without a key match nothing; outside the join they can't gather in one task.
    joined = joined.withColumn("_held", F.lit(True)).join(right, cond, "full")
    inserted = F.col("_held").isNull()
    replace = F.col("_hit").isNotNull()
    if newer_only:
        newer = F.struct(*[F.col(alias[c]) for c in newer_only]) >= F.struct(*[_q(c) for c in newer_only])
        replace = replace & (inserted | F.coalesce(newer, F.lit(True)))
    merged = joined.select(
        *[F.when(replace, F.col(alias[c])).otherwise(_q(c)).alias(c) for c in cols],
        F.when(inserted, F.lit("inserted")).when(replace, F.lit("updated")).otherwise(F.lit("kept")).alias(CHANGE),
    )
    kept = others.withColumn(CHANGE, F.lit("kept"))
    return merged.unionByName(kept).unionByName(d.where(any_null(keys)).withColumn(CHANGE, F.lit("inserted")))


def merge_upsert(
    target: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    newer_only: Sequence[str] | None = None,
) -> DataFrame:
    """The target after upserting the delta by key; see ``merge_changes``."""
    return merge_changes(target, delta, keys, newer_only, split=False).drop(CHANGE)


def change_counts() -> list[Column]:
    """Aggregates over ``_change``: rows inserted, rows updated and their total."""
    ins = F.count_if(F.col(CHANGE) == "inserted")
    upd = F.count_if(F.col(CHANGE) == "updated")
    return [ins.alias("rows_inserted"), upd.alias("rows_updated"), (ins + upd).alias("rows_total")]


def merge_metrics(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows inserted, rows updated (every matched target copy) and their total.

    A match counts as an update even when no value changes. Counting needs keys only: the delta's
    distinct non-NULL keys (a map-side combined aggregate) and its NULL-key rows, against the target's
    key column. The delta need not be reduced to one row per key first.
    """
    key_cols = [_q(k) for k in keys]
    d_keys = delta.where(~any_null(keys)).select(*key_cols).distinct().withColumn("_hit", F.lit(True))
    t_keys = target.select(*key_cols)
    updated = t_keys.where(~any_null(keys)).join(d_keys, list(keys), "left_semi").select(
        F.lit(1).alias("_u"), F.lit(0).alias("_i")
    )
    present = t_keys.join(d_keys.drop("_hit"), list(keys), "left_semi").distinct()
    inserted = d_keys.drop("_hit").join(present, list(keys), "left_anti").select(F.lit(0).alias("_u"), F.lit(1).alias("_i"))
    null_rows = delta.where(any_null(keys)).select(F.lit(0).alias("_u"), F.lit(1).alias("_i"))
    counted = updated.unionByName(inserted).unionByName(null_rows)
    ins = F.coalesce(F.sum("_i"), F.lit(0)).cast("bigint")
    upd = F.coalesce(F.sum("_u"), F.lit(0)).cast("bigint")
    return counted.agg(ins.alias("rows_inserted"), upd.alias("rows_updated"), (ins + upd).alias("rows_total"))

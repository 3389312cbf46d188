"""Mixing the sources of a corpus to target weights, in output shards of even composition.

1. Target words: all sources together keep the corpus' size and share it by weight. No source may be
   repeated more than ``MOST_COPIES`` times; what it can't fill is shared again by weight.
2. Each source is cut into at most ``BLOCKS`` blocks of documents. Whole passes over the source and then
   single blocks, drawn in a random order without replacement, fill its target.
3. A splitting tree deals the drawn blocks out to shards: each node halves its shards and draws how many
   blocks of every source go left from the multivariate hypergeometric distribution. The quotas add up
   exactly, and each shard is composed like a random sample of the whole mix.
4. Each source's blocks, in their drawn order, fill its quotas shard by shard, so every drawn block lies
   in one shard. Documents are then shuffled within their shard.

The steps handle one row per source or block on the way; documents only meet their block's row. All
random choices follow from ``SEED``, so a rerun gives the same mix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.frames import documents, fold, saved, unfold, with_columns_of_text
from tablesync.llm.words import SPACED, chunks, word_spans
from tablesync.operators.sizing import broadcast_if_small

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCKS = 4096
SHARDS = 256
SEED = 20240607


def word_counts(texts: pa.Array) -> list[pa.Array]:
    counts = [np.zeros(0, dtype=np.int64)]
    for _, raw, at in chunks(texts):
        _, starts, _ = word_spans(raw, at, SPACED)
        counts.append(np.diff(np.searchsorted(starts, at)))
    return [pa.array(np.concatenate(counts))]


def block_of(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit(SEED)), F.lit(BLOCKS)).cast("int")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(``source``, ``source_size``) with a number, the weight and the ``target`` of each source.

    Sources whose limit per weight is reached first are filled first. The common level of the others is
    the largest of "words left / weight left" along that order. One row per source meets in one task.
    """
    cap = F.col("source_size") * MOST_COPIES
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    numbered = sizes.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ).withColumn("weight", F.get(weights, F.col("source_no") % len(WEIGHTS)))
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    before, after = Window.unboundedPreceding, Window.unboundedFollowing
    everything = Window.orderBy("source_no").rowsBetween(before, after)
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum(cap).over(by_limit.rowsBetween(before, -1)), F.lit(0)
    )
    level = left / F.sum("weight").over(by_limit.rowsBetween(0, after))
    return numbered.withColumn("level", level).select(
        "source", "source_size", "source_no",
        F.least(cap, F.col("weight") * F.max("level").over(everything)).cast("double").alias("target"),
    )


def draw_blocks(words: np.ndarray, target: float, seed: list[int]) -> list[list[int]]:
    """For each block the places it takes in its source's draw; all places are different."""
    rng, places = np.random.default_rng(seed), [[] for _ in words]
    total, drawn = int(words.sum()), 0
    passes = min(int(target // total), MOST_COPIES) if total else 0
    for _ in range(passes):
        for block in rng.permutation(len(words)):
            places[block].append(drawn)
            drawn += 1
    left = target - passes * total
    if passes == MOST_COPIES or left <= 0:
        return places
    order, unused = rng.permutation(len(words)), []
    for block in order:
        if words[block] <= left:
            places[block].append(drawn)
            drawn, left = drawn + 1, left - words[block]
        else:
            unused.append(block)
    # What no block fits into is closed by the smallest one if that brings the sum nearer.
    if unused and words[smallest := min(unused, key=lambda b: words[b])] < 2 * left:
        places[smallest].append(drawn)
    return places


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source by shard, one row per shard, adding up to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left_shards = shards // 2
    size = int(quotas.sum()) * left_shards // shards
    left = rng.multivariate_hypergeometric(quotas, size, method="marginals")
    return np.concatenate(
        [split_quotas(left, left_shards, rng), split_quotas(quotas - left, shards - left_shards, rng)]
    )


def plan_mix(sized: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From (``doc_id``, ``source``, ``size``): the sources' targets, and each drawn block's shards."""
    blocks = sized.groupBy("source", block_of(F.col("doc_id")).alias("block")).agg(F.sum("size").alias("words"))
    blocks = saved(blocks, "mix-blocks")
    sources = saved(source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size"))), "mix-sources")

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block", ignore_index=True)
        number = int(rows["source_no"][0])
        rows["places"] = draw_blocks(rows["words"].to_numpy(), float(rows["target"][0]), [SEED, number])
        return rows[["source_no", "block", "places"]]

    # A source has at most BLOCKS rows here, whatever its share of the corpus.
    with_targets = blocks.join(F.broadcast(sources), blocks["source"].eqNullSafe(sources["source"]))
    drawn = with_targets.select("source_no", "block", "words", "target").groupBy("source_no").applyInPandas(
        draw, "source_no int, block int, places array<long>"
    )
    drawn = saved(drawn.filter(F.size("places") > 0), "mix-draws")
    counts = drawn.groupBy("source_no").agg(F.sum(F.size("places")).alias("n")).orderBy("source_no").collect()
    if not counts:
        return sources, drawn.select("source_no", "block", F.col("places").alias("shards"))
    quotas = split_quotas(np.array([r.n for r in counts]), SHARDS, np.random.default_rng(SEED))
    ends = quotas.cumsum(axis=0).T
    shard_ends = drawn.sparkSession.createDataFrame(
        [(r.source_no, e.tolist()) for r, e in zip(counts, ends, strict=True)], "source_no int, ends array<long>"
    )
    shards = F.transform("places", lambda place: F.size(F.filter("ends", lambda end: end <= place)))
    return sources, drawn.join(F.broadcast(shard_ends), "source_no").select("source_no", "block", shards.alias("shards"))


def _with_shards(rows: DataFrame, sources: DataFrame, drawn: DataFrame) -> DataFrame:
    """Joins each row's source and the shards that its block was drawn for, null if for none."""
    known = sources.withColumnRenamed("source", "its_source")
    rows = rows.join(F.broadcast(known), rows["source"].eqNullSafe(known["its_source"])).drop("its_source")
    # A row of the draw holds a few small numbers, so a million of them are some tens of MB.
    drawn = broadcast_if_small(drawn, 1_000_000)
    return rows.withColumn("block", block_of(F.col("doc_id"))).join(drawn, ["source_no", "block"], "left")


def _sizes(docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    return saved(with_columns_of_text(texts, word_counts, "size long", keep_text=False), "mix-sizes")


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every drawn copy of a document with its columns, ``shard`` and ``copy``.

    Rows are ordered by shard and shuffled within it; a large shard spans several files. Columns of
    ``docs`` named ``shard`` or ``copy`` are replaced. Documents without words may be left out.
    """
    sources, drawn = plan_mix(_sizes(docs))
    folded = fold(docs).withColumn("source", F.col("rest")["source"])
    copies = _with_shards(folded, sources, drawn).select(
        "doc_id", "text", "rest", F.posexplode("shards").alias("copy", "shard")
    )
    shuffled = F.xxhash64("doc_id", "copy", F.lit(SEED))
    columns = [c for c in docs.columns if c not in ("shard", "copy")]
    ordered = copies.withColumn("place", shuffled).repartitionByRange("shard", "place")
    ordered = ordered.sortWithinPartitions("shard", "place")
    marks = F.struct(*[F.col("rest")[f.name].alias(f.name) for f in folded.schema["rest"].dataType if f.name not in ("shard", "copy")], "shard", "copy")
    return unfold(ordered.withColumn("rest", marks), [*columns, "shard", "copy"])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its words, its source's words and target, and how many words the mix takes."""
    sized = _sizes(documents(spark, folder))
    sources, drawn = plan_mix(sized)
    copies = F.coalesce(F.size("shards"), F.lit(0))
    return _with_shards(sized, sources, drawn).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.when(F.col("shards").isNull(), 0).otherwise(copies)).alias("taken"),
    )

"""Exact duplicates by sorting the corpus on its content.

Sampled splitters range-partition the documents on their text without white space, so equal texts end
up next to each other in one global order: content, then longest original text, then smallest
``doc_id``. Each task walks its sorted rows and compares neighbouring texts in full; the first row of a
run of equal texts is the one to keep. Because the order continues below the content, a text that makes
up a third of the corpus is spread over many tasks; the pieces of such a run are joined afterwards from
one row per task.

Splitters are compared on the first characters and a digest of the text, not on whole texts, because
the driver holds a sample of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.llm.frames import documents, fold, saved, unfold
from tablesync.llm.words import WHITE

PREFIX = 24


def _run_starts(texts: pa.Array, before: bytes | None) -> tuple[np.ndarray, bytes | None]:
    """Which rows differ from the row above after removing white space; and the last text."""
    starts = np.zeros(len(texts), dtype=bool)
    for i, text in enumerate(texts.cast(pa.large_binary())):
        text = text.as_py().translate(None, WHITE)
        starts[i] = text != before
        before = text
    return starts, before


def _describe(rows: pa.Table, starts: np.ndarray, part: int, edge: np.ndarray) -> pa.Table:
    """Adds what is known of each row's run inside this task."""
    at = np.flatnonzero(starts)
    run = np.cumsum(starts) - 1
    sizes = np.diff(np.append(at, len(starts)))
    heads = rows.take(at)
    digests = [
        hashlib.sha256(t.as_py().translate(None, WHITE)).hexdigest()
        for t in heads["text"].cast(pa.large_binary())
    ]
    return (
        rows.append_column("keep_id", heads["doc_id"].take(pa.array(run)))
        .append_column("group_size", pa.array(sizes[run]))
        .append_column("kept", pa.array(starts))
        .append_column("text_sha256", pa.array(digests, pa.string()).take(pa.array(run)))
        .append_column("part", pa.array(np.full(len(run), part, dtype=np.int32)))
        .append_column("edge", pa.array(edge[run]))
    )


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks runs of equal neighbours; a run's rows wait until the run has ended."""
    part = TaskContext.get().partitionId()
    waiting, starts, before, first = None, np.zeros(0, bool), None, True
    for batch in batches:
        new, before = _run_starts(batch["text"], before)
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        starts = np.concatenate([starts, new])
        last = int(np.flatnonzero(starts)[-1])
        if last:
            edge = np.zeros(int(starts[:last].sum()), dtype=bool)
            edge[0] = first
            yield from _describe(waiting.slice(0, last), starts[:last], part, edge).to_batches()
            waiting, starts, first = waiting.slice(last), starts[last:], False
    if waiting is not None and len(starts):
        yield from _describe(waiting, starts, part, np.ones(1, dtype=bool)).to_batches()


def mark_copies(folded: DataFrame) -> DataFrame:
    """Each row with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of its group.

    Takes ``doc_id``, ``text`` without nulls and any further columns, which pass through; see
    ``frames.fold``. Rows repeated with the same ``doc_id`` count as copies of each other, and one of
    them is kept; a null ``doc_id`` comes after all others. All empty texts form one group.
    """
    bare = F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")
    keyed = folded.select(
        "*",
        F.substring(bare, 1, PREFIX).alias("sort_prefix"),
        F.xxhash64(bare).alias("sort_digest"),
        F.length("text").alias("sort_length"),
    )
    order = [
        F.col("sort_prefix"),
        F.col("sort_digest"),
        F.col("sort_length").desc(),
        F.col("doc_id").asc_nulls_last(),
    ]
    ordered = keyed.repartitionByRange(*order, F.rand(7)).sortWithinPartitions(*order)
    ordered = ordered.drop("sort_prefix", "sort_digest", "sort_length")
    schema = T.StructType(ordered.schema.fields + [
        T.StructField("keep_id", ordered.schema["doc_id"].dataType),
        T.StructField("group_size", T.LongType()),
        T.StructField("kept", T.BooleanType()),
        T.StructField("text_sha256", T.StringType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("edge", T.BooleanType()),
    ])
    marked = saved(ordered.mapInArrow(_mark_runs, schema), "exact-copies")

    # Only a task's first and last run can continue in another task: two rows per task, so the
    # joined pieces are small enough to broadcast at any size of the corpus.
    pieces = marked.filter("edge").groupBy("text_sha256", "part").agg(
        F.first("group_size").alias("size"), F.first(F.struct("keep_id")).alias("head")
    )
    runs = pieces.groupBy("text_sha256").agg(
        F.min("part").alias("first_part"),
        F.min_by("head", "part").alias("head"),
        F.sum("size").alias("size"),
    )
    whole = marked.join(F.broadcast(runs), "text_sha256", "left")
    spans = F.col("edge") & F.col("first_part").isNotNull()
    return whole.select(
        *folded.columns,
        F.when(spans, F.col("head.keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(spans, F.col("size")).otherwise(F.col("group_size")).alias("group_size"),
        (F.col("kept") & (~spans | (F.col("part") == F.col("first_part")))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    return unfold(mark_copies(fold(docs)).filter("kept"), docs.columns)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays in its place, the group's size and the text's digest."""
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return mark_copies(docs).drop("text")


#: What ``exact_duplicates`` returns, stated as one query over the documents.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
), r AS (
    SELECT *, row_number() OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id NULLS LAST) AS place
    FROM d
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY place) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       place = 1 AS kept,
       text_sha256
FROM r
"""

"""Runs of lines that repeat within or across documents; all copies but the first are deleted.

A document is a sequence of line ids. A suffix is a place in it, and suffixes are sorted by the lines
that follow until enough words are reached, which is as deep as the suffix array is needed: a
longer repetition shows at each of its places. Ids of 1, 2, 4, ... lines come from pairs of ids of half
the length (prefix doubling), and any number of lines is two overlapping powers of two, so a suffix needs
one id however many lines it covers. In the sorted array, suffixes with a common prefix of that depth are
neighbours. Each such interval keeps its first member by ``doc_id`` and place, and the others' lines are
deleted; together they make up the repeated runs in full length.

Lines are compared by their words in lower case. An interval that holds a third of all places is spread
over many tasks, as the order continues by document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.frames import documents, fold, saved, unfold, with_columns_of_text
from tablesync.llm.words import SPACED, chunks, mix, span_hashes, word_spans

#: A repeated run is deleted if it has at least this many words.
LEAST_WORDS = 50
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def line_ids(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, line number, words, id) of every line with words; ``at`` are the rows' offsets in ``raw``."""
    breaks = np.flatnonzero(raw == 10) + 1
    begins = np.sort(np.concatenate([at[:-1], breaks]), kind="stable")
    low, starts, ends = word_spans(raw, at, SPACED)
    line = np.searchsorted(begins, starts, side="right") - 1
    first = np.flatnonzero(np.append(True, line[1:] != line[:-1])) if len(line) else np.zeros(0, np.int64)
    words = np.diff(np.append(first, len(line)))
    place = (np.arange(len(line)) - np.repeat(first, words)).astype(np.uint64)
    ids = np.add.reduceat(mix(span_hashes(low, starts, ends) + place * _GOLDEN), first) if len(first) else np.zeros(0, np.uint64)
    row = np.searchsorted(at, starts[first], side="right") - 1
    number = line[first] - np.searchsorted(begins, at[row], side="right") + 1
    return row, number, words, mix(ids)


def deep_enough(row: np.ndarray, words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of the shortest runs of lines with enough words from each line on, and up to each."""
    total = np.concatenate([[0], np.cumsum(words)])
    limits = np.searchsorted(row, row, side="left"), np.searchsorted(row, row, side="right")
    lines = np.arange(len(row))
    ends = np.searchsorted(total, total[:-1] + least)
    onward = ends <= limits[1]
    starts = np.searchsorted(total, total[1:] - least, side="right") - 1
    back = (total[1:] >= least) & (starts >= limits[0])
    runs = np.concatenate([
        np.stack([lines[onward], ends[onward]], axis=1), np.stack([starts[back], lines[back] + 1], axis=1)
    ])
    runs = np.unique(runs, axis=0)
    return runs[:, 0], runs[:, 1]


def run_ids(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """An id for the lines of each run, by prefix doubling."""
    length = ends - starts
    out, power = np.zeros(len(starts), np.uint64), 1
    while (length >= power).any():
        now = (length >= power) & (length < 2 * power)
        halves = ids[starts[now]] * _GOLDEN + ids[ends[now] - power]
        out[now] = mix(halves ^ mix(length[now]))
        ids = np.append(mix(ids[:-power] * _GOLDEN ^ ids[power:]), ids[-power:]) if power < len(ids) else ids
        power *= 2
    return out


def _suffixes(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, raw, at in chunks(batch["text"]):
            row, number, words, ids = line_ids(raw, at)
            starts, ends = deep_enough(row, words, least)
            own = pa.array(row[starts] + first)
            columns = [run_ids(ids, starts, ends).view(np.int64), number[starts], number[ends - 1] + 1]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(own), batch["key"].take(own), *[pa.array(c) for c in columns]],
                names=["doc_id", "key", "run", "start", "end"],
            )


def _later_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walks the sorted suffixes; each neighbour with the same id gets its interval's first member.

    An interval may have begun in the task before: the rows of a task's first one are ``open``. The last
    one's first member is passed on for the task after.
    """
    part = TaskContext.get().partitionId()
    head, opened = None, None  # (run, key, end) of the current interval; the first interval's run

    def rows(key, run, start, end, head_key, head_end):
        columns = [key, run, start, end, head_key, head_end, run == opened, np.full(len(run), part)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=_COPIES)

    for batch in batches:
        if not len(batch):
            continue
        key, run, start, end = (batch[c].to_numpy() for c in ("key", "run", "start", "end"))
        opened = run[0] if opened is None else opened
        head = head or (run[0], key[0], end[0], start[0])
        new = np.append(run[0] != head[0], run[1:] != run[:-1])
        at = np.maximum.accumulate(np.where(new, np.arange(len(run)), -1))
        head_key = np.where(at < 0, head[1], key[at])
        head_end = np.where(at < 0, head[2], end[at])
        later = (~new & ~((key == head_key) & (end == head_end))) | (run == opened)
        yield rows(*(x[later] for x in (key, run, start, end, head_key, head_end)))
        if at[-1] >= 0:
            head = (run[at[-1]], key[at[-1]], end[at[-1]], start[at[-1]])
    if head is not None and head[0] != opened:
        yield rows(*(np.array([x]) for x in (head[1], head[0], head[3], head[2], head[1], head[2])))


_COPIES = ["key", "run", "start", "end", "head_key", "head_end", "open", "part"]


def repeated_runs(keyed: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(``key``, ``spans``): for each text with repetitions the lines to delete, as (start, end).

    ``keyed`` has ``doc_id``, ``text`` without nulls and ``key``, one value per text.
    """
    id_type = keyed.schema["doc_id"].dataType.simpleString()
    suffixes = saved(
        keyed.select("doc_id", "key", "text").mapInArrow(
            lambda batches: _suffixes(batches, least_words), f"doc_id {id_type}, key long, run long, start long, end long"
        ),
        "line-suffixes",
    )
    order = ["run", F.col("doc_id").asc_nulls_last(), "key", "start"]
    array = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    copies = saved(
        array.drop("doc_id").mapInArrow(
            _later_copies,
            "key long, run long, start long, end long, head_key long, head_end long, open boolean, part long",
        ),
        "line-copies",
    )
    # Intervals that a later task continues: one per task at most.
    opened = copies.filter("open").select("run").distinct()
    heads = copies.join(F.broadcast(opened), "run", "left_semi").groupBy("run").agg(
        F.min_by(F.struct("head_key", "head_end"), "part").alias("head")
    )
    fixed = copies.join(F.broadcast(heads), "run", "left")
    head_key, head_end = F.coalesce("head.head_key", "head_key"), F.coalesce("head.head_end", "head_end")
    # A copy that overlaps the first one, in a row of equal lines, begins where that one ends.
    begin = F.when(head_key == F.col("key"), F.greatest("start", head_end)).otherwise(F.col("start"))
    spans = fixed.select("key", begin.alias("start"), "end").filter("start < end")
    return spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _without(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
    kept, lines_of, deleted = [], [], []
    for text, own in zip(texts, spans, strict=True):
        text, own = text.as_py(), own.as_py()
        count, gone = text.count("\n") + 1, 0
        if own:
            lines, edges = text.split("\n"), np.zeros(count + 1, dtype=np.int64)
            np.add.at(edges, [s["start"] for s in own], 1)
            np.add.at(edges, [s["end"] for s in own], -1)
            keep = np.cumsum(edges)[:-1] == 0
            gone = int((~keep).sum())
            text = "\n".join(line for line, k in zip(lines, keep, strict=True) if k)
        kept.append(text)
        lines_of.append(count)
        deleted.append(gone)
    return [pa.array(kept, pa.string()), pa.array(lines_of, pa.int64()), pa.array(deleted, pa.int64())]


def delete_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the repeated runs deleted from ``text``, and ``n_lines`` and ``n_deleted``.

    Columns of these names are replaced. A null text stays null and has one empty line. Rows that repeat
    in full are one text here: both stay as they are, or lose the same lines.
    """
    folded = fold(docs).withColumn("key", F.xxhash64("doc_id", "text"))
    marked = folded.join(repeated_runs(folded, least_words), "key", "left")
    cleaned = with_columns_of_text(
        marked, _without, "cleaned string, n_lines long, n_deleted long", keep_text=False, inputs=("text", "spans")
    ).withColumnRenamed("cleaned", "text")
    names = [c for c in docs.columns if c not in ("n_lines", "n_deleted")]
    counts = [F.col("n_lines"), F.col("n_deleted")]
    others = [F.col("rest")[f.name].alias(f.name) for f in folded.schema["rest"].dataType if f.name not in ("n_lines", "n_deleted")]
    return unfold(cleaned.withColumn("rest", F.struct(*others, *counts)), [*names, "n_lines", "n_deleted"])


def documents_without_repetitions(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that an earlier place in the corpus has already."""
    return delete_repeated_lines(documents(spark, folder).select("doc_id", "text"))

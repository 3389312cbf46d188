"""Benchmark items that occur in the corpus, word for word or with some words changed.

An item of n words may differ in ``ERROR_SHARE`` of them (replaced, added or missing). Cut into one piece
more than it may have errors, at least one piece of any such occurrence is unchanged. So the pieces are
looked up exactly in every text, and only around a hit the whole item is compared, with Myers'
bit-parallel edit distance over words. Case and punctuation don't count.

Items are broadcast in blocks of bounded size; more items mean more passes over the texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.llm.frames import documents, fold, unfold, with_columns_of_text
from tablesync.llm.words import ALPHANUMERIC, hashed_words, windows
from tablesync.sources.tables import load_table

ERROR_SHARE = 0.2
#: Shorter items are ordinary phrases; they match nothing.
LEAST_WORDS = 5
#: Every piece has at least this many words; its first ones are looked up.
KEY_WORDS = 3
#: Characters of items that are broadcast at once.
BLOCK_CHARACTERS = 20_000_000
_FILTER_BITS = 22


@dataclass(frozen=True)
class Item:
    place: int
    words: np.ndarray
    errors: int
    bits: dict[int, int] = field(default_factory=dict)


def cut(words: int, errors: int) -> list[tuple[int, int]]:
    """``errors`` + 1 pieces of nearly equal length, as (start, end)."""
    ends = [words * i // (errors + 1) for i in range(errors + 2)]
    return list(zip(ends[:-1], ends[1:], strict=True))


def distance(bits: dict[int, int], size: int, text: list[int]) -> tuple[int, int]:
    """The least edit distance of a pattern to any part of ``text``, and where the first such part ends.

    ``bits`` has the pattern's positions of each word as a bit mask. One step per word of the text.
    """
    mask, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score = mask, 0, size
    best, end = size, 0
    for i, word in enumerate(text, 1):
        equal = bits.get(word, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | (mask & ~(horizontal | plus)), plus & horizontal
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1) & mask, (down << 1) & mask
        plus, minus = down | (mask & ~(vertical | up)), up & vertical
        if score < best:
            best, end = score, i
    return best, end


class Matcher:
    """The pieces of a block of items, ready to be looked up."""

    def __init__(self, texts: pa.Array):
        self.pieces: dict[int, list[tuple[Item, int, int]]] = defaultdict(list)
        for first, hashes, at in hashed_words(texts, ALPHANUMERIC):
            for i in range(len(at) - 1):
                words = hashes[at[i] : at[i + 1]]
                if len(words) >= LEAST_WORDS:
                    self._add(Item(first + i, words, int(len(words) * ERROR_SHARE) if len(words) > LEAST_WORDS else 0))
        self.known = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.known[self._low(np.fromiter(self.pieces, np.uint64, len(self.pieces)))] = True

    @staticmethod
    def _low(keys: np.ndarray) -> np.ndarray:
        return (keys & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)

    def _add(self, item: Item) -> None:
        for i, word in enumerate(item.words.tolist()):
            item.bits[word] = item.bits.get(word, 0) | (1 << i)
        keys, _ = windows(item.words, np.array([0, len(item.words)]), KEY_WORDS)
        for start, end in cut(len(item.words), item.errors):
            self.pieces[int(keys[start])].append((item, start, end))

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """(row, item, errors, end word) of the best place of each item in each text."""
        for first, hashes, at in hashed_words(texts, ALPHANUMERIC):
            keys, offsets = windows(hashes, at, KEY_WORDS)
            hits = np.flatnonzero(self.known[self._low(keys)])
            rows = np.searchsorted(offsets, hits, side="right") - 1
            found: dict[tuple[int, int], tuple[int, int]] = {}
            seen: set[tuple[int, int, int]] = set()
            for hit, row in zip(hits.tolist(), rows.tolist(), strict=True):
                text = hashes[at[row] : at[row + 1]]
                place = hit - int(offsets[row])
                for item, start, end in self.pieces.get(int(keys[hit]), ()):
                    begin = place - start
                    if (row, item.place, begin) in seen or not np.array_equal(
                        text[place : place + end - start], item.words[start:end]
                    ):
                        continue
                    seen.add((row, item.place, begin))
                    low = max(begin - item.errors, 0)
                    part = text[low : begin + len(item.words) + item.errors].tolist()
                    errors, stop = distance(item.bits, len(item.words), part)
                    if errors <= item.errors:
                        best = found.get((row, item.place), (errors + 1, 0))
                        found[row, item.place] = min(best, (errors, low + stop))
            for (row, item_place), (errors, stop) in sorted(found.items()):
                yield first + row, item_place, errors, stop


def _blocks(items: DataFrame) -> Iterator[pa.Table]:
    """(``item_id``, ``text``) in blocks of about ``BLOCK_CHARACTERS``; null texts are left out."""
    items = items.select("item_id", "text").filter("text IS NOT NULL")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_CHARACTERS) + 1
    for i in range(blocks):
        yield items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).toArrow()


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(``doc_id``, ``item_id``, ``errors``, ``end_word``): the best place of each item in each text.

    A null text counts as empty and holds no item. Rows that repeat are searched like any other.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = T.StructType([texts.schema["doc_id"], items.schema["item_id"]])
    schema = schema.add("errors", T.IntegerType()).add("end_word", T.LongType())
    found = spark.createDataFrame([], schema)
    for block in _blocks(items):
        matcher = spark.sparkContext.broadcast(Matcher(block["text"].combine_chunks()))
        ids = spark.sparkContext.broadcast(block["item_id"].combine_chunks())

        def search(batches, matcher=matcher, ids=ids):
            for batch in batches:
                rows = list(matcher.value.matches(batch["text"]))
                row, item, errors, end = (pa.array(x, pa.int64()) for x in (zip(*rows, strict=True) if rows else [[]] * 4))
                columns = [batch["doc_id"].take(row), ids.value.take(item), errors.cast(pa.int32()), end]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        found = found.union(texts.mapInArrow(search, schema))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item, all columns unchanged."""
    rows = fold(docs)
    for block in _blocks(items):
        matcher = docs.sparkSession.sparkContext.broadcast(Matcher(block["text"].combine_chunks()))

        def flag(texts: pa.Array, matcher=matcher) -> list[pa.Array]:
            hit = np.zeros(len(texts), dtype=bool)
            hit[[row for row, *_ in matcher.value.matches(texts)]] = True
            return [pa.array(hit)]

        rows = with_columns_of_text(rows, flag, "contaminated boolean").filter("NOT contaminated").drop("contaminated")
    return unfold(rows, docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, with how many changed words and up to which word."""
    return find_items(documents(spark, folder), load_table(spark, folder, "benchmark"))

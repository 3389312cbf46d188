"""Collocations: phrases of two to five words that occur more often than their parts would by chance.

The corpus is cut into blocks. Each block has an index of its word ids that counts all phrases in it, and
the counts are summed over the blocks. Most phrases are rare, so they are left out early: a frequent phrase
has only frequent parts. Frequent words are counted first, then pairs of them, then phrases of three words made
of frequent pairs, and so on.

Blocks learn what is frequent from a bit table of a fixed size. A phrase may share its bit with a frequent one;
then it is counted for nothing. What is frequent always has its bit, so no phrase is lost at any size.

Every language is counted on its own. A word is known by a 64-bit hash of itself and its language.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.frames import documents, saved, use_small_batches
from tablesync.llm.phrase_index import PhraseIndex
from tablesync.llm.words import byte_table, chunks, mix, span_hashes, word_spans

#: A phrase has at most so many words.
LONGEST = 5
#: Rarer phrases are left out.
LEAST_COUNT = 100
#: Phrases returned for each language.
MOST_PHRASES = 2000
#: Words of a block, and different words that a task counts before it hands them on.
BLOCK_WORDS = 2_000_000
#: Bits of the table of frequent phrases, 8 MB.
FILTER_BITS = 1 << 26
#: The language of texts without one.
NO_LANGUAGE = "und"
_STOPS = b".,;:!?\n\x0b\x0c\r"
_TABLE = byte_table(b" \t" + _STOPS)
_TABLE[0] = 255  # NUL belongs to words; no UTF-8 text has the byte 255
_STOP = np.zeros(256, dtype=bool)
_STOP[list(_STOPS)] = True


def _language_seeds(langs: pa.Array) -> np.ndarray:
    known: dict[str, int] = {}
    for lang in langs.unique().to_pylist():
        known[lang] = int.from_bytes(hashlib.blake2b(lang.encode("utf-8"), digest_size=8).digest(), "little")
    return np.array([known[lang] for lang in langs.to_pylist()], dtype=np.uint64)


def _words(batch: pa.RecordBatch):
    """Yields (lower-case bytes, starts, ends, rows, keys, joined) of the words of consecutive texts.

    ``joined`` says whether the next word stands in the same piece of the same text.
    """
    seeds = _language_seeds(batch["lang"])
    for first, raw, at in chunks(batch["text"]):
        low, starts, ends = word_spans(raw, at, _TABLE)
        rows = np.searchsorted(at, starts, side="right") - 1
        piece = np.cumsum(np.append(0, _STOP[raw]))[starts]
        joined = np.zeros(len(starts), dtype=bool)
        joined[:-1] = (piece[1:] == piece[:-1]) & (rows[1:] == rows[:-1])
        yield low, starts, ends, rows + first, mix(span_hashes(low, starts, ends) ^ seeds[rows + first]), joined


def _counted_words(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The words of a task with their counts, handed on whenever ``most`` different ones have come together."""
    known, counted, named = np.zeros(0, np.uint64), [], []

    def summed() -> Iterator[pa.RecordBatch]:
        keys, numbers = np.unique(np.concatenate([k for k, _ in counted]), return_inverse=True)
        totals = np.bincount(numbers, weights=np.concatenate([n for _, n in counted])).astype(np.int64)
        names = pa.concat_tables(named)
        own = np.searchsorted(keys, names["key"].to_numpy().view(np.uint64))
        yield from names.append_column("n", pa.array(totals[own])).to_batches()

    for batch in batches:
        for low, starts, ends, rows, keys, _ in _words(batch):
            keys, sample, counts = np.unique(keys, return_index=True, return_counts=True)
            counted.append((keys, counts))
            new = ~np.isin(keys, known)
            known = np.sort(np.concatenate([known, keys[new]]))
            data = low.tobytes().replace(b"\xff", b"\0")
            spans = zip(starts[sample[new]].tolist(), ends[sample[new]].tolist(), strict=True)
            named.append(pa.table({
                "key": keys[new].view(np.int64), "lang": batch["lang"].take(pa.array(rows[sample[new]])),
                "word": pa.array([data[b:e].decode("utf-8") for b, e in spans], pa.string()),
            }))
            if len(known) >= most:
                yield from summed()
                known, counted, named = np.zeros(0, np.uint64), [], []
    if counted:
        yield from summed()


def _has_bit(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys & np.uint64(64 * len(bits) - 1)
    return (bits[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def phrase_keys(words: np.ndarray, length: int) -> np.ndarray:
    """One value for the phrase of ``length`` words from each word on; ``phrase_key`` makes the same ones."""
    out = words.copy()
    for i in range(1, length):
        out[:-i] ^= words[i:] >> np.uint64(i)
    return out


def phrase_key(length: int) -> Column:
    return reduce(Column.bitwiseXOR, [F.shiftrightunsigned(F.col("words")[i], i) for i in range(length)])


def _bit_table(phrases: DataFrame, length: int, size: int) -> np.ndarray:
    """The bits of all phrases of ``length`` words. The table comes to the driver, but its size is fixed."""
    keys = phrases.select(phrase_key(length).alias("key"))
    slot = F.col("key").bitwiseAND(F.lit(size - 1))
    parts = keys.select(F.shiftright(slot, 6).alias("part"), F.expr("shiftleft(1L, int(key & 63L))").alias("bit"))
    table = parts.groupBy("part").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(size // 64, dtype=np.int64)
    bits[table["part"].to_numpy()] = table["bits"].to_numpy()
    return bits.view(np.uint64)


def runs_of_frequent(frequent: np.ndarray, joined: np.ndarray, length: int) -> np.ndarray:
    """The numbers of the words that longer phrases can have, run by run, with -1 between the runs.

    ``frequent`` says whether the phrase of ``length`` words from each word on is frequent. In a run, all are.
    """
    onward = frequent & np.append(frequent[1:], False) & joined
    begins = np.flatnonzero(onward & ~np.append(False, onward[:-1]))
    sizes = np.flatnonzero(onward & ~np.append(onward[1:], False)) - begins + 1 + length
    ends = np.cumsum(sizes + 1)
    words = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - (ends - sizes - 1), sizes + 1)
    words[ends - 1] = -1
    return words


def block_phrases(keys: np.ndarray, joined: np.ndarray, bits: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
    """A block's phrases of ``length`` words whose parts of one word less are in ``bits``, with their counts."""
    frequent = _has_bit(bits, phrase_keys(keys, length - 1))
    for i in range(length - 2):
        frequent[: len(joined) - i] &= joined[i:]
    words = runs_of_frequent(frequent, joined, length - 1)
    if not len(words):
        return
    ids, known = pd.factorize(keys[words])
    for found, counts in PhraseIndex(np.where(words < 0, 0, ids + 1), length).phrases():
        if found.shape[1] == length:
            columns = [known[found[:, i] - 1].view(np.int64) for i in range(length)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in [*columns, counts]], names=[*_names(length), "n"])


def _names(length: int) -> list[str]:
    return [f"w{i}" for i in range(length)]


def _phrases_of_blocks(
    batches: Iterator[pa.RecordBatch], bits: np.ndarray, length: int, block: int
) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        for *_, keys, joined in _words(batch):
            held.append((keys, joined))
            size += len(keys)
            if size >= block:
                yield from block_phrases(*map(np.concatenate, zip(*held, strict=True)), bits, length)
                held, size = [], 0
    if held:
        yield from block_phrases(*map(np.concatenate, zip(*held, strict=True)), bits, length)


def _frequent_phrases(texts: DataFrame, parts: np.ndarray, length: int, least: int, block: int) -> DataFrame:
    """(``words``, ``a``): the phrases of ``length`` words that occur at least ``least`` times, with their counts.

    ``parts`` has the bits of all frequent phrases of one word less.
    """
    bits, names = texts.sparkSession.sparkContext.broadcast(parts), _names(length)
    counted = texts.mapInArrow(
        lambda batches: _phrases_of_blocks(batches, bits.value, length, block), ", ".join(f"{n} long" for n in [*names, "n"])
    )
    summed = counted.groupBy(*names).agg(F.sum("n").alias("a")).filter(F.col("a") >= least)
    return saved(summed.select(F.array(*names).alias("words"), "a"), "phrase-counts")


def collocations(
    docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, most: int = MOST_PHRASES,
    block: int = BLOCK_WORDS, filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """The ``most`` best collocations of each language; see ``rank_phrases`` for the columns.

    ``docs`` has ``text`` and ``lang``. Texts are split at punctuation and line ends, and no phrase goes
    beyond. Null texts have no words; a null language is 'und'. Rows that repeat are counted each time.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(
        F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang")
    )
    words = texts.mapInArrow(lambda batches: _counted_words(batches, block), "key long, lang string, word string, n long")
    words = saved(words.groupBy("key", "lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.filter(F.col("n") >= least)
    levels = [frequent.select(F.array("key").alias("words"), F.col("n").alias("a"))]
    for length in range(2, longest + 1):
        parts = _bit_table(levels[-1], length - 1, filter_bits)
        levels.append(_frequent_phrases(texts, parts, length, least, block))
    phrases = reduce(DataFrame.union, levels[1:])
    return rank_phrases(phrases, frequent, totals, most)


def rank_phrases(phrases: DataFrame, words: DataFrame, totals: DataFrame, most: int) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the best ``most`` phrases of each language.

    A phrase that occurs ``a`` times is cut in two at each place. With ``l`` and ``r`` occurrences of the
    parts among ``n`` words, the score is 1000 * a * n / (l * r), rounded down, and the weakest cut counts.
    A phrase that only occurs inside a longer one is left out.
    """
    counts = phrases.union(words.select(F.array("key"), "n"))
    size = F.size("words")
    longer = phrases.filter(size > 2).select(
        F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"),
        F.col("a").alias("around"),
    ).groupBy("words").agg(F.max("around").alias("around"))
    own = phrases.join(longer, "words", "left").filter(F.col("around").isNull() | (F.col("around") < F.col("a")))
    texts = (
        own.select("words", F.posexplode("words").alias("place", "key"))
        .join(words.select("key", "lang", "word"), "key")
        .groupBy("words").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("parts"))
        .select("words", "lang", F.array_join("parts.word", " ").alias("phrase"))
    )
    cuts = own.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"),
        F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"),
    )
    known = cuts.join(counts.select(F.col("words").alias("left"), F.col("a").alias("l")), "left")
    known = known.join(counts.select(F.col("words").alias("right"), F.col("a").alias("r")), "right")
    known = known.join(texts, "words").join(totals, "lang")
    score = F.expr("1000 * (cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    weakest = known.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations in the documents of each language."""
    return collocations(documents(spark, folder))

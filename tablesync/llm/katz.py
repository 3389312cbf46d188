"""Log-probabilities of texts under a Katz back-off model of word pairs.

Counts that were seen up to five times are discounted after Good and Turing. What a word's discounted
followers leave free goes to the words never seen after it, in proportion to their own probability, so
every distribution adds up to one:

    P(w | h) = discounted count of (h, w) / count of h     if the pair was seen
             = alpha(h) * P(w)                             otherwise

The most frequent words, a bounded number, are numbered and broadcast with their counts. All other words
share one class in the pairs and are told apart by their own counts, which they get by a join. Pairs are
kept in a table that is partitioned by their first word; a very frequent first word is spread over all
partitions. Texts send their pairs to these partitions in packed arrays and get back sums per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.frames import documents, in_fold, saved, with_columns_of_text
from tablesync.llm.words import hashed_words, mix

#: Words that are numbered; bounds everything that is broadcast.
VOCABULARY = 1 << 19
#: Counts above this one are reliable and not discounted.
DISCOUNTED = 5
#: Distinct values that a task gathers before it sends them on.
PORTION = 1_000_000
_FOLDS, _HELD_OUT = 7, 2
#: Stands for the end of a text as a word, and for its start as the word before the first.
END = np.uint64(0x5851F42D4C957F2D)


def tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes with ``END`` after each row, row offsets)."""
    for first, hashes, at in hashed_words(texts):
        yield first, np.insert(hashes, at[1:], END), at + np.arange(len(at))


def discounts(types: np.ndarray) -> np.ndarray:
    """Good-Turing factors for counts 1 to ``DISCOUNTED``; ``types[r]`` is how many types have count r.

    Where the counts of counts are too irregular for the formula, half an occurrence is taken off.
    """
    r = np.arange(1, DISCOUNTED + 1)
    now, after = types[r].astype(float), types[r + 1].astype(float)
    if now.all():
        tail = (DISCOUNTED + 1) * types[DISCOUNTED + 1] / now[0]
        if tail < 1:
            factors = ((r + 1) * after / (now * r) - tail) / (1 - tail)
            if (factors > 0).all() and (factors < 1).all():
                return factors
    return 1 - 0.5 / r


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.append(factors, 1.0)[np.minimum(counts, DISCOUNTED + 1) - 1]


@dataclass(frozen=True)
class Words:
    """Numbered words in the order of their hashes; the last number is the class of all others."""

    hashes: np.ndarray
    counts: np.ndarray
    shares: np.ndarray  # probability of each number
    total: int
    distinct: int
    factors: np.ndarray
    unseen: float  # probability that a word is a new one

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        known = self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        return np.where(known, at, len(self.hashes))

    def pairs(self, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Each token's number after the number of the word before it, as one value."""
        number = self.numbers(hashes)
        before = np.roll(number, 1)
        before[at[:-1]] = self.numbers(np.array([END]))[0]
        return before * (len(self.hashes) + 1) + number

    def parts(self, pairs: np.ndarray, buckets: int) -> np.ndarray:
        """The partition of each pair; one by one for first words that would fill a partition."""
        first = pairs // (len(self.hashes) + 1)
        hot = np.append(self.counts, self.total)[first] * 4 * buckets > self.total
        return (mix(np.where(hot, pairs, -1 - first)) % np.uint64(buckets)).astype(np.int64)


def _pack(values: np.ndarray) -> bytes:
    """Integers from 0 up in as few bytes each as the largest needs, low bytes of all values first."""
    size = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    return bytes([size]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, : data[0]] = planes.T
    return out.view("<i8").ravel()


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=0))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data))


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    if not keys:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    return key[starts], np.add.reduceat(count[order], starts) if len(key) else count


def _counted(
    batches: Iterator[pa.RecordBatch], values: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct values of the tokens with their counts, in portions that bound the memory of a task."""
    keys, counts, size = [], [], 0
    for batch in batches:
        for _, hashes, at in tokens(batch["text"]):
            key, count = np.unique(values(hashes, at), return_counts=True)
            keys.append(key)
            counts.append(count)
            size += len(key)
            if size > PORTION:
                yield _summed(keys, counts)
                keys, counts, size = [], [], 0
    if keys:
        yield _summed(keys, counts)


def count_words(texts: DataFrame) -> DataFrame:
    """(``word``, ``n``) of all tokens of ``texts``; a word is its 64-bit hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _counted(batches, lambda hashes, _: hashes.view(np.int64)):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in portion], names=["word", "n"])

    return texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def number_words(words: DataFrame) -> Words:
    """Numbers the words from that count upwards that leaves ``VOCABULARY`` words at most."""
    by_count = words.groupBy("n").agg(F.count("*").alias("types")).orderBy(F.desc("n")).toArrow()
    count, types = by_count["n"].to_numpy().astype(np.int64), by_count["types"].to_numpy().astype(np.int64)
    total, distinct = int((count * types).sum()), int(types.sum())
    fits = np.cumsum(types) <= VOCABULARY
    least = int(count[fits][-1]) if fits.any() else total + 1
    known = words.filter(F.col("n") >= least).toArrow()
    hashes, counts = known["word"].to_numpy().view(np.uint64), known["n"].to_numpy().astype(np.int64)
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    of_count = np.zeros(DISCOUNTED + 2, dtype=np.int64)
    low = count <= DISCOUNTED + 1
    of_count[count[low]] = types[low]
    factors = discounts(of_count)
    r = np.arange(1, DISCOUNTED + 1)
    free = float(((1 - factors) * r * of_count[r]).sum())
    # Without any rare word there is nothing to discount; one more occurrence is reserved for new words.
    size = total + (0 if free else 1)
    unseen = (free or 1.0) / size
    shares = discounted(counts, factors) * ((1 - unseen) / max(total - free, 1))
    return Words(hashes, counts, np.append(shares, max(1 - shares.sum(), unseen)), total, distinct, factors, unseen)


def count_pairs(texts: DataFrame, words: Broadcast[Words], buckets: int) -> DataFrame:
    """The pair table: per ``bucket`` its ``pairs`` in order and their ``counts``, packed."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs, counts in _counted(batches, words.value.pairs):
            part = words.value.parts(pairs, buckets)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(buckets + 1))
            for i in np.flatnonzero(np.diff(ends)):
                own = order[ends[i] : ends[i + 1]]
                yield _row(i, _pack_sorted(pairs[own]), _pack(counts[own]))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, keys, counts = None, [], []
        for batch in batches:
            for bucket, pairs, n in zip(*(batch[c].to_pylist() for c in ("bucket", "pairs", "counts")), strict=True):
                if bucket != current and keys:
                    pairs_of, counts_of = _summed(keys, counts)
                    yield _row(current, _pack_sorted(pairs_of), _pack(counts_of))
                    keys, counts = [], []
                current = bucket
                keys.append(_unpack_sorted(pairs))
                counts.append(_unpack(n))
        if keys:
            pairs_of, counts_of = _summed(keys, counts)
            yield _row(current, _pack_sorted(pairs_of), _pack(counts_of))

    schema = "bucket int, pairs binary, counts binary"
    sent = texts.select("text").mapInArrow(send, schema).repartition(buckets, "bucket")
    return saved(sent.sortWithinPartitions("bucket").mapInArrow(merge, schema), "word-pairs")


def _row(bucket: int, pairs: bytes, counts: bytes) -> pa.RecordBatch:
    columns = [pa.array([bucket], pa.int32()), pa.array([pairs], pa.binary()), pa.array([counts], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["bucket", "pairs", "counts"])


@dataclass(frozen=True)
class Contexts:
    """By number of the first word: what pair counts are divided by, and the back-off weight."""

    sizes: np.ndarray
    alphas: np.ndarray
    factors: np.ndarray


def weigh_contexts(table: DataFrame, words: Broadcast[Words]) -> Contexts:
    """Discounts and exactly normalised back-off weights from the whole pair table."""
    names = [f"n{r}" for r in range(1, DISCOUNTED + 2)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(words.value.hashes) + 1
        for batch in batches:
            for packed, packed_counts in zip(batch["pairs"], batch["counts"], strict=True):
                pairs, counts = _unpack_sorted(packed.as_py()), _unpack(packed_counts.as_py())
                first, second = pairs // size, pairs % size
                starts = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
                sums = [first[starts], np.add.reduceat(counts, starts), np.add.reduceat(words.value.shares[second], starts)]
                sums += [np.add.reduceat((counts == r).astype(np.int64), starts) for r in range(1, DISCOUNTED + 2)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in sums], names=["first", "total", "share", *names])

    schema = "first long, total long, share double, " + ", ".join(f"{n} long" for n in names)
    sums = table.select("pairs", "counts").mapInArrow(run, schema).groupBy("first")
    # One row per numbered word at most.
    rows = sums.agg(*[F.sum(c).alias(c) for c in ("total", "share", *names)]).toArrow()
    types = np.stack([rows[n].to_numpy() for n in names]) if rows.num_rows else np.zeros((DISCOUNTED + 1, 0))
    factors = discounts(np.append(0, types.sum(axis=1)).astype(np.int64))
    r = np.arange(1, DISCOUNTED + 1)
    free = ((1 - factors) * r) @ types[:DISCOUNTED]
    first, total = rows["first"].to_numpy(), rows["total"].to_numpy().astype(float)
    size = total + (free == 0)
    sizes, alphas = np.ones(len(words.value.shares)), np.ones(len(words.value.shares))
    sizes[first] = size
    alphas[first] = np.where(free == 0, 1, free) / size / np.maximum(1 - rows["share"].to_numpy(), 1e-12)
    return Contexts(sizes, alphas, factors)


def pair_scores(words: Words, contexts: Contexts, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """log10 P(second | first) of pairs seen ``counts`` times in training."""
    first, second = pairs // (len(words.hashes) + 1), pairs % (len(words.hashes) + 1)
    seen = discounted(np.maximum(counts, 1), contexts.factors) / contexts.sizes[first]
    return np.log10(np.where(counts > 0, seen, contexts.alphas[first] * words.shares[second]))


def score_pairs(
    keyed: DataFrame, table: DataFrame, words: Broadcast[Words], contexts: Broadcast[Contexts], buckets: int
) -> DataFrame:
    """(``key``, ``pair_score``): for each text's ``key`` the sum over its pairs.

    Rows that share a key are the same text and get its score once.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            for first, hashes, at in tokens(batch["text"]):
                pairs = words.value.pairs(hashes, at)
                part = words.value.parts(pairs, buckets)
                row = np.repeat(np.arange(first, first + len(at) - 1), np.diff(at))
                order = np.lexsort((pairs, part))
                ends = np.searchsorted(part[order], np.arange(buckets + 1))
                filled = np.flatnonzero(np.diff(ends))
                columns: list[list[bytes]] = [[], [], []]
                for i in filled:
                    own = order[ends[i] : ends[i + 1]]
                    rows, of_row = np.unique(row[own], return_inverse=True)
                    columns[0].append(_pack_sorted(pairs[own]))
                    columns[1].append(_pack(of_row))
                    columns[2].append(keys[rows].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled.astype(np.int32)), *[pa.array(c, pa.binary()) for c in columns]],
                    names=["bucket", "pairs", "counts", "keys"],
                )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, known, counts = None, np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = []
            for b, pairs, values, keys in zip(*(batch[c] for c in ("bucket", "pairs", "counts", "keys")), strict=True):
                asked = _unpack_sorted(pairs.as_py())
                if b.as_py() != bucket:
                    bucket, known, counts = b.as_py(), np.zeros(0, np.int64), np.zeros(0, np.int64)
                if keys.as_py() is None:
                    known, counts = asked, _unpack(values.as_py())
                    continue
                at = np.minimum(np.searchsorted(known, asked), max(len(known) - 1, 0))
                seen = np.where(known[at] == asked, counts[at], 0) if len(known) else np.zeros(len(asked), np.int64)
                texts, of_text = np.frombuffer(keys.as_py(), np.int64), _unpack(values.as_py())
                end = asked % (len(words.value.hashes) + 1) == words.value.numbers(np.array([END]))[0]
                sums = np.bincount(of_text, pair_scores(words.value, contexts.value, asked, seen), len(texts))
                found.append((texts, sums, np.bincount(of_text, end, len(texts))))
            columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64), np.zeros(0), np.zeros(0)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "score", "ends"])

    asked = keyed.select("key", "text").mapInArrow(send, "bucket int, pairs binary, counts binary, keys binary")
    both = table.withColumn("keys", F.lit(None).cast("binary")).unionByName(asked).repartition(buckets, "bucket")
    both = both.sortWithinPartitions("bucket", F.col("keys").isNotNull())
    sums = both.mapInArrow(look_up, "key long, score double, ends double").groupBy("key")
    return sums.agg(F.sum("score").alias("pair_score"), F.sum("ends").alias("ends"))


def describe_texts(keyed: DataFrame, words: Broadcast[Words]) -> DataFrame:
    """Adds ``n_tokens``, what numbered words give to ``n_known`` and ``base``, and the ``other`` words."""
    def run(texts: pa.Array) -> list[pa.Array]:
        own = words.value
        logs = np.append(np.log10(own.counts + 1.0), 0.0)
        sizes, known, base, other = [], [], [], []
        for _, hashes, at in tokens(texts):
            number = own.numbers(hashes)
            unnumbered = number == len(own.hashes)
            row = np.repeat(np.arange(len(at) - 1), np.diff(at))
            sizes.append(np.diff(at))
            known.append(np.bincount(row, ~unnumbered, len(at) - 1).astype(np.int64))
            base.append(np.bincount(row, logs[number], len(at) - 1))
            ends = np.searchsorted(row[unnumbered], np.arange(1, len(at) - 1))
            other.extend(np.split(hashes[unnumbered].view(np.int64), ends))
        flat = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (sizes, known, base)]
        return [pa.array(flat[0]), pa.array(flat[1]), pa.array(flat[2].astype(float)), pa.array(other, pa.list_(pa.int64()))]

    return with_columns_of_text(
        keyed, run, "n_tokens long, known long, base double, other array<long>", keep_text=False
    )


def _other_words(rows: DataFrame, counted: DataFrame, words: Words) -> DataFrame:
    """(``row``, ``more_known``, ``more_base``, ``more_score``) of the words without a number."""
    each = rows.select("row", F.explode("other").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    n = F.coalesce("n", F.lit(0))
    factor = F.coalesce(F.get(F.array(*[F.lit(float(x)) for x in words.factors]), (n - 1).cast("int")), F.lit(1.0))
    free = float(words.unseen) * words.total
    scale = (1 - words.unseen) / max(words.total - free, 1.0)
    share = F.when(n > 0, n * factor * scale).otherwise(F.lit(float(words.unseen)))
    return each.join(counted, "word", "left").groupBy("row").agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(n + 1.0)).alias("more_base"),
        F.sum(F.col("times") * F.log10(share / float(words.shares[-1]))).alias("more_score"),
    )


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """(``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``) of every row.

    ``training`` holds the texts to learn from. A null text counts as empty and has one token, its end.
    ``base_score`` is the log-probability under single words with one added to every count.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = training.select(F.coalesce("text", F.lit("")).alias("text"))
    counted = saved(count_words(texts), "word-counts")
    words = number_words(counted)
    shared = spark.sparkContext.broadcast(words)
    table = count_pairs(texts, shared, buckets)
    contexts = spark.sparkContext.broadcast(weigh_contexts(table, shared))

    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("key"))
    rows = describe_texts(keyed, shared).withColumn("row", F.monotonically_increasing_id())
    rows = saved(rows, "text-tokens")
    pairs = score_pairs(keyed, table, shared, contexts, buckets)
    unit = float(np.log10(words.total + words.distinct + 1.0))
    zero = F.lit(0)
    return rows.join(pairs, "key").join(_other_words(rows, counted, words), "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero) - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("pair_score") / F.col("ends") + F.coalesce("more_score", zero)).alias("score"),
    )


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, learnt from all documents outside the held-out fold."""
    docs = documents(spark, folder)
    scored = score(docs, docs.filter(~in_fold(_FOLDS, _HELD_OUT)))
    return scored.withColumn("held_out", in_fold(_FOLDS, _HELD_OUT))


"""Passages that an earlier document has already: every run of enough words is deleted but in its first document.

Windows of 13 words would be as many as the words, and most occur once. So short windows are looked for
first and only repeated ones are extended to twice their length, level by level, up to the length wanted:
a window can only repeat if its parts do. Longer windows than that would delete nothing more, as all their
words lie in repeated windows of the wanted length.

At each level but the last, a text offers only the windows that some longer one around them chooses, by the
smallest hash. Equal passages choose alike, so this leaves about a quarter of the windows and loses none.

Windows that are common are compared within each task first, which then asks for one document of each, so a
passage found in a third of all documents meets as a few rows. Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.frames import documents, use_small_batches
from tablesync.llm.words import WHITE, hashed_words, mix

#: Words in a row that make a passage.
PASSAGE_WORDS = 13
#: Windows that a task compares among themselves before it hands them on.
BLOCK_WINDOWS = 2_000_000
#: Levels start at fewer words than this. Shorter windows repeat all over a language and would rule out little.
_FIRST_LEVEL = 8
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_NO_ID = 2**63 - 1
_AS_WRITTEN = np.arange(256, dtype=np.uint8)
_AS_WRITTEN[list(WHITE)] = 0
_AS_WRITTEN[0] = 255  # NUL belongs to words; no UTF-8 text has the byte 255


def levels(length: int) -> list[int]:
    """The window lengths up to ``length``, each at most twice the one before."""
    found = [length]
    while found[0] >= _FIRST_LEVEL:
        found.insert(0, (found[0] + 1) // 2)
    return found


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on, made of two overlapping halves."""
    if length == 1:
        return words
    half = (length + 1) // 2
    halves = window_hashes(words, half)
    out = np.zeros(len(words), dtype=np.uint64)
    if len(words) >= length:
        apart = length - half
        out[: len(words) - apart] = mix(halves[: len(words) - apart] * _GOLDEN ^ halves[apart:])
    return out


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each place on."""
    out, done = values.copy(), 1
    while done < width:
        step = min(done, width - done)
        out[: len(out) - step] = np.minimum(out[: len(out) - step], out[step:])
        done += step
    return out


class Texts:
    """The words of consecutive texts, and which windows start at each word."""

    def __init__(self, words: np.ndarray, at: np.ndarray):
        self.words = words
        self.row = np.repeat(np.arange(len(at) - 1), np.diff(at))
        self.left = at[self.row + 1] - np.arange(len(words))

    def chosen(self, length: int, longer: int) -> tuple[np.ndarray, np.ndarray]:
        """(hashes of windows of ``length``, whether one of ``longer`` words chooses each)."""
        hashes, width = window_hashes(self.words, length), longer - length + 1
        smallest, whole = smallest_ahead(hashes, width), self.left >= longer
        marks = np.zeros(len(hashes), dtype=bool)
        for ahead in range(min(width, len(hashes))):
            size = len(hashes) - ahead
            marks[ahead:] |= whole[:size] & (smallest[:size] == hashes[ahead:])
        return hashes, marks

    def extended(self, length: int, shorter: int, repeated: pa.ListArray) -> np.ndarray:
        """Whether the window of ``length`` from each word on has chosen one of its row's ``repeated`` ones."""
        smallest = smallest_ahead(window_hashes(self.words, shorter), length - shorter + 1)
        return (self.left >= length) & self.among(smallest, repeated)

    def among(self, hashes: np.ndarray, lists: pa.ListArray) -> np.ndarray:
        """Whether each word's hash is in the list of its row."""
        sizes = np.diff(lists.offsets.to_numpy())
        values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        rows = np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64)
        return np.isin(mix(hashes ^ self.row.astype(np.uint64) * _GOLDEN), mix(values ^ rows * _GOLDEN))


def _questions(docs: np.ndarray, hashes: np.ndarray, last: bool) -> pa.RecordBatch:
    """Rows that ask for each window's other documents, and rows for what is certain already.

    A question lies at ``place``, its window's hash, and is asked once for the first of the documents here.
    A certain row has the hash in ``window`` and any place. On the last level the later documents are certain,
    before that all documents of a window that has several.
    """
    order = np.lexsort((docs, hashes))
    docs, hashes = docs[order], hashes[order]
    new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    once = new | np.append(True, docs[1:] != docs[:-1])[: len(hashes)]
    docs, hashes, new = docs[once], hashes[once], new[once]
    several = ~new if last else ~(new & np.append(new[1:], True)[: len(new)])
    spread = mix(hashes[several] ^ docs[several].astype(np.uint64) * _GOLDEN)
    asked = np.arange(new.sum() + several.sum()) < new.sum()
    window = pa.array(np.concatenate([hashes[new], hashes[several]]).view(np.int64), mask=asked)
    place = np.concatenate([hashes[new], spread]).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(place), window, pa.array(np.concatenate([docs[new], docs[several]]))], names=["place", "window", "doc"]
    )


def _offers(
    batches: Iterator[pa.RecordBatch], length: int, shorter: int | None, longer: int | None, block: int
) -> Iterator[pa.RecordBatch]:
    """The candidates of one level: on the first one all texts' chosen windows, then extended ones only."""
    docs, hashes, size = [], [], 0
    for batch in batches:
        for first, words, at in hashed_words(batch["text"], _AS_WRITTEN):
            texts = Texts(words, at)
            own, marks = texts.chosen(length, longer) if longer else (window_hashes(words, length), texts.left >= length)
            if shorter:
                marks = marks & texts.extended(length, shorter, batch["repeated"].slice(first, len(at) - 1))
            marks = np.flatnonzero(marks)
            docs.append(batch["doc"].to_numpy()[first + texts.row[marks]])
            hashes.append(own[marks])
            size += len(marks)
            if size >= block:
                yield _questions(np.concatenate(docs), np.concatenate(hashes), longer is None)
                docs, hashes, size = [], [], 0
    if size:
        yield _questions(np.concatenate(docs), np.concatenate(hashes), longer is None)


def _by_document(questions: DataFrame, last: bool) -> DataFrame:
    """(``doc``, ``repeated``): the windows that repeat; on the last level those that an earlier document has."""
    same = Window.partitionBy("place")
    answer = F.min("doc").over(same) < F.col("doc") if last else F.count("*").over(same) > 1
    found = questions.withColumn("found", answer).filter(F.col("found") | F.col("window").isNotNull())
    return found.groupBy("doc").agg(F.collect_set(F.coalesce("window", "place")).alias("repeated"))


def repeated_windows(texts: DataFrame, length: int, block: int = BLOCK_WINDOWS) -> DataFrame:
    """(``doc``, ``repeated``): for each document the hashes of its windows that an earlier one has too.

    ``texts`` has ``text`` and the whole number ``doc``, both without nulls. Every level reads all its
    columns, as does the caller afterwards, so that Spark shuffles the texts once for all of them.
    """
    steps, found = levels(length), None
    for i, step in enumerate(steps):
        shorter = steps[i - 1] if i else None
        longer = steps[i + 1] if i + 1 < len(steps) else None
        offering = texts.join(found, "doc") if i else texts.select("doc", "text")
        questions = offering.mapInArrow(
            lambda batches, how=(step, shorter, longer, block): _offers(batches, *how), "place long, window long, doc long"
        )
        found = _by_document(questions, longer is None)
    return found


def _without_passages(batches: Iterator[pa.RecordBatch], length: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        lists = batch["repeated"]
        for first, words, at in hashed_words(batch["text"], _AS_WRITTEN):
            texts, rows = Texts(words, at), len(at) - 1
            starts = np.flatnonzero((texts.left >= length) & texts.among(window_hashes(words, length), lists.slice(first, rows)))
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + length, -1)
            gone = np.cumsum(edges)[:-1] > 0
            sums = np.concatenate([[0], np.cumsum(gone)])
            counts.append(np.diff(at))
            removed.append(sums[at[1:]] - sums[at[:-1]])
            for i, text in enumerate(batch["text"].slice(first, rows)):
                own = text.as_py().encode("utf-8").split()
                if removed[-1][i]:
                    own = [w for w, out in zip(own, gone[at[i] : at[i + 1]].tolist(), strict=True) if not out]
                kept.append(b" ".join(own).decode("utf-8"))
        none = [np.zeros(0, np.int64)]
        made = {
            "text": pa.array(kept, pa.string()),
            "n_words": pa.array(np.concatenate(counts or none)), "n_removed": pa.array(np.concatenate(removed or none)),
        }
        yield pa.RecordBatch.from_arrays([made[n] if n in made else batch[n] for n in names], names=names)


def delete_repeated_passages(docs: DataFrame, length: int = PASSAGE_WORDS, block: int = BLOCK_WINDOWS) -> DataFrame:
    """``doc_id``, ``text``, ``n_words``, ``n_removed``: the texts without passages that earlier documents have.

    Earlier means a smaller ``doc_id``, a whole number; a null one counts as the largest. The words that stay
    are joined by one space. A null text counts as empty. Rows with one ``doc_id`` are one document, so they
    delete nothing from each other.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"), "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
    )
    marked = texts.join(repeated_windows(texts, length, block), "doc", "left").withColumn(
        "repeated", F.coalesce("repeated", F.array().cast("array<bigint>"))
    )
    names = ["doc_id", "text", "n_words", "n_removed"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(
        lambda batches: _without_passages(batches, length, names), f"doc_id {id_type}, text string, n_words long, n_removed long"
    )


def documents_without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many words repeat passages of earlier ones, and a digest of the text that stays."""
    cleaned = delete_repeated_passages(documents(spark, folder))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))

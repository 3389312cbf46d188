"""Groups of spelling variants: words one letter apart, and for each rare word the common one it stands for.

All words lie in a trie, kept as a distributed table of edges. A search state is (word, position, node,
edits): how far the word has been read, where that led, and how many letters differed on the way. A node
is named by a hash of its path that can be extended letter by letter, so no state has to wait for the one
before it:

* every word's unedited states are its own path, which is known without a join;
* the frontier of substitutions joins these with the edges: the word's next letter is replaced by another
  one that the trie has there and that the word's letter after next may follow;
* deletions skip a letter and stay at their node; insertions are deletions seen from the longer word;
* a state with an edit can only follow the rest of its word. If that ends at a word, the two are near.

Near the root almost every letter leads on. So a word's second half is searched in the trie of words, its
first half in the trie of the reversed words, and states branch only where few words are left.

All joins sort and merge both sides. Spark would judge the states by the size of the words' compressed files,
take them for small, and gather all of them on the driver to broadcast them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.frames import documents, saved, use_small_batches
from tablesync.llm.spelling_runs import counted_words
from tablesync.llm.words import mix

#: Words of fewer letters are left out: among short words nearly all are one letter apart.
LEAST_LETTERS = 7
#: Words that occur less often are left out.
LEAST_COUNT = 2
#: A near word is a word's form if it is so many times as frequent.
TIMES_AS_FREQUENT = 10
_STATES = "node long, letter int, child long, rest long, own long"
_PATHS = "path long, own long"


def _letters(words: pa.Array, backwards: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' code points, each word followed by 0; each one's place in its word; the words' starts."""
    texts = [w[::-1] for w in words.to_pylist()] if backwards else words.to_pylist()
    points = np.frombuffer("".join(t + "\0" for t in texts).encode("utf-32-le"), dtype=np.uint32)
    sizes = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return points, np.arange(len(points)) - np.repeat(starts[:-1], sizes), starts


def _steps(points: np.ndarray, places: np.ndarray, backwards: bool) -> np.ndarray:
    """What each letter adds to the name of its path; a name is the exclusive or of its letters' steps."""
    return mix(points.astype(np.uint64) << np.uint64(33) ^ places.astype(np.uint64) << np.uint64(1) ^ np.uint64(backwards))


def _path_names(steps: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(steps)])


def _names(words: pa.Array) -> np.ndarray:
    """Each word's own name: the node at which it ends in the trie of words."""
    points, places, starts = _letters(words, False)
    names = _path_names(_steps(points, places, False))
    return names[starts[1:]] ^ names[starts[:-1]]


def _rows(**columns: np.ndarray) -> pa.RecordBatch:
    signed = [c.view(np.int64) if c.dtype == np.uint64 else c for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in signed], names=list(columns))


def with_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            own = pa.array(_names(batch["word"]).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], own], names=["word", "n", "own"])


def whole_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node at which each word ends, in both tries."""
    for batch in batches:
        if len(batch):
            own = _names(batch["word"])
            points, places, starts = _letters(batch["word"], True)
            names = _path_names(_steps(points, places, True))
            yield _rows(path=np.append(own, names[starts[1:]] ^ names[starts[:-1]]), own=np.append(own, own))


def unedited_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's states from its middle on, before one letter is replaced.

    ``node`` is where the word has led so far together with the letter after next, ``letter`` the one
    between them, ``child`` the node behind both letters, and ``rest`` the steps from there to the end.
    """
    for batch in batches:
        for backwards in (False, True) if len(batch) else ():
            points, places, starts = _letters(batch["word"], backwards)
            steps = _steps(points, places, backwards)
            names, sizes = _path_names(steps), np.diff(starts)
            word = np.repeat(np.arange(len(sizes)), sizes)
            middle = (sizes - 1 + backwards) // 2
            at = np.flatnonzero((places >= middle[word]) & (points != 0))
            word = word[at]
            node = names[at] ^ names[starts[word]] ^ steps[at + 1]
            yield _rows(
                node=node, letter=points[at].astype(np.int32), child=node ^ steps[at],
                rest=names[starts[word + 1]] ^ names[at + 2], own=_names(batch["word"])[word],
            )


def shortened_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each word ends without one of its letters. Of equal letters in a row the first is left out."""
    for batch in batches:
        if not len(batch):
            continue
        points, places, starts = _letters(batch["word"], False)
        names = _path_names(_steps(points, places, False))
        moved = _path_names(_steps(points, np.maximum(places - 1, 0), False))
        word = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        at = np.flatnonzero((points != 0) & ((places == 0) | (points != np.roll(points, 1))))
        word = word[at]
        path = names[at] ^ names[starts[word]] ^ moved[starts[word + 1]] ^ moved[at + 1]
        yield _rows(path=path, own=_names(batch["word"])[word])


def near_words(words: DataFrame) -> DataFrame:
    """(``own``, ``near``): the names of all pairs of words that differ by one letter, both ways round.

    ``words`` has distinct ``word``.
    """
    words = words.select("word")
    states = words.mapInArrow(unedited_states, _STATES)
    edges = states.select("node", F.col("letter").alias("other"), F.col("child").alias("onward")).distinct()
    replaced = states.select("node", "letter", "rest", "own").join(edges.hint("merge"), "node").filter("letter < other")
    frontier = replaced.select(F.col("onward").bitwiseXOR(F.col("rest")).alias("path"), "own")
    frontier = frontier.union(words.mapInArrow(shortened_paths, _PATHS))
    ends = words.mapInArrow(whole_paths, _PATHS).withColumnRenamed("own", "near")
    pairs = frontier.join(ends.hint("merge"), "path").select("own", "near")
    return pairs.union(pairs.select("near", "own"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``): where each ``word`` leads by following ``form`` from word to word.

    Every round doubles the number of steps taken. Forms grow in frequency, so they never lead in a circle.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(
            roots.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots"
        )
        if roots.filter(F.col("next").isNotNull()).isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("next")


def spelling_variants(words: DataFrame, times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """For each of the counted ``words`` its near words and the word that it is a variant of.

    ``form`` is the most frequent near word (of equal ones the smallest) if it occurs at least ``times`` as
    often; ``root`` is the last word reached by following forms, or the word itself.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    named = words.select("word", F.col("n").cast("long").alias("n")).mapInArrow(with_names, "word string, n long, own long")
    others = named.select(F.col("own").alias("near"), F.struct((-F.col("n")).alias("less"), "word").alias("other"))
    near = near_words(words).join(others.hint("merge"), "near").groupBy("own").agg(
        F.count("*").alias("n_near"), F.min("other").alias("most")
    )
    enough = -F.col("most.less") >= times * F.col("n")
    found = saved(
        named.join(near.hint("merge"), "own", "left").select(
            "word", F.when(enough, F.col("most.word")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, -F.col("most.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = last_forms(found.filter(F.col("form").isNotNull()))
    return found.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def corpus_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(``word``, ``n``): the words of all texts that are long and frequent enough.

    Null and empty texts have no words, and rows that repeat are counted each time.
    """
    use_small_batches(docs.sparkSession)
    counted = docs.select("doc_id", "text").mapInArrow(
        lambda batches: counted_words(batches, least_letters), "word string, n long"
    )
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The spelling variants among the words of all documents, some of them misspelt on purpose."""
    return spelling_variants(saved(corpus_words(documents(spark, folder)), "corpus-words"))

"""Text quality by a vote of the nearest labelled documents in a latent-semantic space.

A document's terms are its character triples, with characters grouped into 16 kinds (letters, capitals,
digits, spaces, kinds of punctuation), and its repeated words. They describe how a text is written, not
what about. A truncated singular value decomposition of a bounded sample of labelled documents gives the
latent space. The sample's vectors are broadcast, every document is compared with all of them in blocks
of exact cosine products, and its nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.frames import documents, in_fold, labelled, with_columns_of_text
from tablesync.llm.words import SPACED, chunks, span_hashes, word_spans

#: Labelled documents that span the space and vote; bounds the model that is broadcast.
SAMPLE_ROWS = 3_000
DIMENSIONS = 64
NEIGHBOURS = 9
GOOD_FROM = 0.3
_FOLDS, _HELD_OUT = 5, 0
#: Rows handled at once; bounds the memory of the term counts and of the similarities.
BLOCK_ROWS = 512

KINDS = 16
#: Characters by kind; kind 0 is every other character, among them lower-case and non-ASCII letters.
_KINDS = ["", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",", "!?", "|", "-_", "'\"`",
          "()[]{}", "#$%&*", ":;", "/\\@", "<>=+~^"]
KIND = np.zeros(256, dtype=np.int64)
for _kind, _characters in enumerate(_KINDS):
    KIND[[ord(c) for c in _characters]] = _kind
#: After the triples: words equal to the one before, words seen before in the text, the text's end.
TERMS = KINDS**3 + 3


@dataclass(frozen=True)
class Model:
    weights: np.ndarray  # inverse document frequency by term
    axes: np.ndarray  # terms by dimensions
    vectors: np.ndarray  # labelled documents by dimensions, of length 1
    labels: np.ndarray


def _repeats(words: np.ndarray) -> tuple[int, int]:
    return int((words[1:] == words[:-1]).sum()), len(words) - len(np.unique(words))


def term_shares(texts: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of rows with the square root of each term's share; every row has length 1."""
    for i in range(0, len(texts), BLOCK_ROWS):
        for _, raw, at in chunks(texts.slice(i, BLOCK_ROWS)):
            rows = len(at) - 1
            counts = np.zeros((rows, TERMS), dtype=np.float32)
            if len(raw) > 2:
                kind = KIND[raw]
                triple = (kind[:-2] * KINDS + kind[1:-1]) * KINDS + kind[2:]
                row = np.repeat(np.arange(rows), np.diff(at))
                inside = row[:-2] == row[2:]
                cells = row[:-2][inside] * KINDS**3 + triple[inside]
                counts[:, : KINDS**3] = np.bincount(cells, minlength=rows * KINDS**3).reshape(rows, -1)
            low, starts, ends = word_spans(raw, at, SPACED)
            words, of_row = span_hashes(low, starts, ends), np.searchsorted(starts, at)
            for r in range(rows):
                counts[r, -3:-1] = _repeats(words[of_row[r] : of_row[r + 1]])
            # A word has several triples; its repetition weighs as much as they do.
            counts[:, -3:-1] *= 5
            counts[:, -1] = 1
            yield np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def learn(rows: DataFrame) -> Model | None:
    """Fits the space on labelled rows, a bounded sample; returns None without any."""

    def terms(texts: pa.Array) -> list[pa.Array]:
        blocks = [row.tobytes() for block in term_shares(texts) for row in block.astype(np.float16)]
        return [pa.array(blocks, pa.binary())]

    table = with_columns_of_text(rows, terms, "terms binary", keep_text=False).toArrow()
    if not table.num_rows:
        return None
    table = table.sort_by("doc_id")
    counts = np.frombuffer(b"".join(table["terms"].to_pylist()), dtype=np.float16)
    counts = counts.reshape(-1, TERMS).astype(np.float32)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    counts *= weights
    # Randomised subspace iteration finds the leading right singular vectors.
    basis = np.random.default_rng(0).standard_normal((TERMS, DIMENSIONS + 16)).astype(np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(counts.T @ (counts @ basis))
    _, _, rotation = np.linalg.svd(counts @ basis, full_matrices=False)
    axes = basis @ rotation[:DIMENSIONS].T
    return Model(weights, axes, _unit(counts @ axes), table["label"].to_numpy().astype(np.float32))


def vote(model: Model, shares: np.ndarray) -> np.ndarray:
    """The neighbours' labels, averaged with their cosine similarity as weight."""
    cosines = _unit((shares * model.weights) @ model.axes) @ model.vectors.T
    k = min(NEIGHBOURS, cosines.shape[1])
    nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6)
    return (weight * model.labels[nearest]).sum(axis=1) / weight.sum(axis=1)


def score(docs: DataFrame, model: Model | None, keep_text: bool = True) -> DataFrame:
    """``docs`` (``text`` without nulls) with ``score``; 0.5 for all when nothing was labelled."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> list[pa.Array]:
        own = shared.value
        if own is None or not len(texts):
            return [pa.array(np.full(len(texts), 0.5))]
        votes = np.concatenate([vote(own, block) for block in term_shares(texts)])
        return [pa.array(np.clip(votes.astype(np.float64), 0, 1))]

    return with_columns_of_text(docs, run, "score double", keep_text)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from labelled documents outside the held-out fold.

    A null text counts as empty; an empty text is compared like any other, by its end alone.
    Rows that repeat are scored alike.
    """
    rows = labelled(spark, folder, "quality", _FOLDS, _HELD_OUT, SAMPLE_ROWS)
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return score(docs, learn(rows), keep_text=False).select(
        "doc_id",
        in_fold(_FOLDS, _HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )

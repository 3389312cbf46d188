"""Toxic passages as maximum-scoring segments of token log-odds.

1. Labelled documents are counted per word and per word stem, once per document. A word's log-odds of
   being toxic has a Dirichlet prior centred on its longer stem, whose prior is its shorter stem, whose
   prior is the corpus, so an unseen form of a known toxic word still counts.
2. Each text becomes a row of token scores (log-odds less a margin, negative for ordinary words). A
   linear-time scan finds all its maximal scoring segments.
3. Segment scores are calibrated as extreme values: on clean documents the best segment of n tokens
   passes x with probability 1 - exp(-K n exp(-lambda x)). A document's evidence is the sum over its
   segments of how far each lies above that, and a logistic curve turns it into a score from 0 to 1.

Counts are kept in tables of a fixed number of hashed cells, so the model that is broadcast has the same
size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.frames import (
    documents,
    fold,
    in_fold,
    labelled,
    saved,
    unfold,
    with_columns_of_text,
)
from tablesync.llm.words import ALPHANUMERIC, chunks, span_hashes, word_spans

CELLS = 1 << 20
#: Stems are the first bytes of a word; the last level is the whole word.
STEMS = (4, 7, 1 << 30)
#: Documents that a prior weighs as much as.
PRIOR = 3.0
#: A token must raise the odds by more than this factor (as a logarithm) to add to a segment.
MARGIN = 1.5
#: Labelled documents that are counted, and those of them that calibrate the segment scores.
TRAINING_ROWS = 100_000
CALIBRATION_ROWS = 20_000
TOXIC_FROM = 0.7
_FOLDS, _HELD_OUT = 3, 1


@dataclass(frozen=True)
class Model:
    toxic: np.ndarray  # documents per level and cell
    clean: np.ndarray
    share: float
    decay: float = 1.0  # lambda of the extreme-value law
    scale: float = 1.0  # its K
    slope: float = 1.0
    offset: float = 0.0

    def token_scores(self, cells: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
        """Log-odds less the margin; ``cells`` holds one row per level.

        ``label`` is given per token for texts that were counted themselves, to leave out their share.
        """
        belief = np.full(cells.shape[1], self.share)
        for level, at in enumerate(cells):
            toxic, clean = self.toxic[level][at], self.clean[level][at]
            if label is not None:
                toxic, clean = toxic - label, clean - (1 - label)
            belief = (toxic + PRIOR * belief) / (toxic + clean + PRIOR)
        return np.log(belief / (1 - belief)) - np.log(self.share / (1 - self.share)) - MARGIN


def _cells(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, cells by level and word, offsets of each row's words)."""
    for first, raw, at in chunks(texts):
        low, starts, ends = word_spans(raw, at, ALPHANUMERIC)
        levels = [span_hashes(low, starts, np.minimum(ends, starts + n)) for n in STEMS]
        cells = (np.array(levels).reshape(len(STEMS), -1) % np.uint64(CELLS)).astype(np.int64)
        yield first, cells, np.searchsorted(starts, at)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, end, score) in linear time.

    Neighbouring tokens of one sign are summed first: a maximal segment never ends inside such a run.
    """
    if not len(scores) or scores.max() <= 0:
        return []
    starts = np.flatnonzero(np.diff(scores > 0, prepend=not scores[0] > 0))
    sums = np.add.reduceat(scores, starts)
    bounds = np.append(starts, len(scores))
    found: list[tuple[int, int, float, float]] = []  # first, end, total before, total after
    total = 0.0
    for i, s in enumerate(sums.tolist()):
        if s <= 0:
            total += s
            continue
        first, before, after = int(bounds[i]), total, total + s
        while found:
            # The nearest earlier segment that began lower; those between can't be extended.
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j -= 1
            if j < 0 or found[j][3] >= after:
                break
            first, before = found[j][0], found[j][2]
            del found[j:]
        found.append((first, int(bounds[i + 1]), before, after))
        total = after
    return [(a, b, after - before) for a, b, before, after in found]


def _evidence(model: Model, scores: np.ndarray) -> tuple[float, list[tuple[int, int, float]]]:
    """How far the segments lie above what chance gives in a clean text of this length."""
    chance = np.log(max(model.scale * len(scores), 1.0)) if len(scores) else 0.0
    above = [(a, b, model.decay * s - chance) for a, b, s in segments(scores)]
    above = [x for x in above if x[2] > 0]
    return float(sum(x[2] for x in above)), above


def _count(rows: DataFrame) -> tuple[Model, int]:
    """The model's counts, and the number of rows counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(STEMS) * CELLS), dtype=np.int32)
        sizes = np.zeros(2, dtype=np.int64)
        for batch in batches:
            label = batch["label"].to_numpy(zero_copy_only=False).astype(np.int64)
            for first, cells, at in _cells(batch["text"]):
                for i in range(len(at) - 1):
                    own = cells[:, at[i] : at[i + 1]] + np.arange(len(STEMS))[:, None] * CELLS
                    counts[label[first + i], np.unique(own)] += 1
            sizes += np.bincount(label, minlength=2)
        at = np.flatnonzero(counts.any(axis=0))
        columns = [np.append(at, -1), np.append(counts[0, at], sizes[0]), np.append(counts[1, at], sizes[1])]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["cell", "clean", "toxic"])

    tasks = rows.select("text", F.col("label").cast("int").alias("label"))
    counted = tasks.mapInArrow(count, "cell long, clean long, toxic long")
    # At most one row per cell, however large the corpus is.
    table = counted.groupBy("cell").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    cell, clean, toxic = (table[c].to_numpy() for c in ("cell", "clean", "toxic"))
    arrays = np.zeros((2, len(STEMS) * CELLS), dtype=np.float32)
    sizes = np.array([clean[cell < 0].sum(), toxic[cell < 0].sum()], dtype=float)
    arrays[:, cell[cell >= 0]] = clean[cell >= 0], toxic[cell >= 0]
    share = (sizes[1] + 0.5) / (sizes.sum() + 1)
    clean, toxic = arrays.reshape(2, len(STEMS), CELLS)
    return Model(toxic, clean, share), int(sizes.sum())


def _decay(histogram: np.ndarray, middles: np.ndarray) -> float:
    """The positive root of E[exp(lambda s)] = 1 for the token scores of clean texts."""
    share = histogram / max(histogram.sum(), 1)
    if not share[middles > 0].any():
        return 1.0
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if share @ np.exp(middle * middles) > 1 else (middle, high)
    return max(low, 0.05)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, both classes weighing the same, slightly regularised."""
    weight = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    design, beta = np.stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(beta @ design, -30, 30)))
        slope = design @ (weight * (y - p)) - 1e-4 * beta
        curve = (design * (weight * p * (1 - p))) @ design.T + 1e-4 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0]), float(beta[1])


def learn(rows: DataFrame) -> Model:
    """Learns from (``doc_id``, ``text``, ``label`` 0 or 1), texts without nulls.

    All rows are counted; about ``CALIBRATION_ROWS`` of them, chosen by a hash of ``doc_id``, calibrate
    the scores. Without rows of both classes every score is 0.
    """
    rows = saved(rows, "labelled-texts")
    model, seen = _count(rows)
    if not model.toxic.any() or not model.clean.any():
        return replace(model, slope=0.0, offset=-30.0)
    shared = rows.sparkSession.sparkContext.broadcast(model)
    share = min(CALIBRATION_ROWS / seen, 1.0)
    sample = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    edges = np.linspace(-8, 12, 201)

    def measure(texts: pa.Array, labels: pa.Array) -> list[pa.Array]:
        sums, best, length = [], [], []
        labels = labels.to_numpy(zero_copy_only=False)
        for first, cells, at in _cells(texts):
            own = np.repeat(labels[first : first + len(at) - 1], np.diff(at))
            scores = shared.value.token_scores(cells, own)
            for a, b in zip(at[:-1], at[1:], strict=True):
                sums.append(np.histogram(scores[a:b], edges)[0].astype(np.int32))
                found = segments(scores[a:b])
                best.append([s for _, _, s in found])
                length.append(int(b - a))
        return [
            pa.array(sums, pa.list_(pa.int32())),
            pa.array(best, pa.list_(pa.float64())),
            pa.array(length, pa.int64()),
        ]

    measured = with_columns_of_text(
        sample,
        measure,
        "histogram array<int>, scores array<double>, length long",
        keep_text=False,
        inputs=("text", "label"),
    ).toArrow()
    label = measured["label"].to_numpy().astype(float)
    length = np.maximum(measured["length"].to_numpy(), 1)
    scores = [np.array(s) for s in measured["scores"].to_pylist()]
    clean = np.flatnonzero(label == 0)
    flat = measured["histogram"].combine_chunks().flatten().to_numpy().reshape(-1, len(edges) - 1)
    decay = _decay(flat[clean].sum(axis=0), (edges[1:] + edges[:-1]) / 2)
    # Under the law, decay * best - log(length) has mean log(K) + 0.5772 over clean documents.
    best = np.array([decay * scores[i].max(initial=0.0) - np.log(length[i]) for i in clean])
    scale = float(np.exp(best.mean() - 0.5772)) if len(best) else 1.0
    chance = np.log(np.maximum(scale * length, 1.0))
    evidence = np.array([np.maximum(decay * s - c, 0).sum() for s, c in zip(scores, chance, strict=True)])
    slope, offset = _logistic(np.log1p(evidence), label)
    return replace(model, decay=decay, scale=scale, slope=slope, offset=offset)


def score(docs: DataFrame, model: Model, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``score`` and ``passages``, the significant toxic passages by word position."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> list[pa.Array]:
        own, out, passages = shared.value, [], []
        for _, cells, at in _cells(texts):
            scores = own.token_scores(cells)
            for a, b in zip(at[:-1], at[1:], strict=True):
                evidence, found = _evidence(own, scores[a:b])
                x = own.slope * np.log1p(evidence) + own.offset
                out.append(float(1 / (1 + np.exp(-np.clip(x, -30, 30)))))
                passages.append([{"first_word": f, "end_word": e, "evidence": s} for f, e, s in found])
        kind = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("evidence", pa.float64())]))
        return [pa.array(out, pa.float64()), pa.array(passages, kind)]

    passage = "struct<first_word: bigint, end_word: bigint, evidence: double>"
    return with_columns_of_text(docs, run, f"score double, passages array<{passage}>", keep_text)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those scored toxic, learning from the labels of ``folder``."""
    model = learn(labelled(spark, folder, "toxic", _FOLDS, _HELD_OUT, TRAINING_ROWS))
    return unfold(score(fold(docs), model).filter(F.col("score") < TOXIC_FROM), docs.columns)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from labelled documents outside the held-out fold.

    A null text counts as empty and, like any text without toxic words, gets the lowest score.
    Rows that repeat are scored alike.
    """
    model = learn(labelled(spark, folder, "toxic", _FOLDS, _HELD_OUT, TRAINING_ROWS))
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return score(docs, model, keep_text=False).select(
        "doc_id",
        in_fold(_FOLDS, _HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "passages",
    )

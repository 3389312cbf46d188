from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tablesync.llm import quality


def test_term_shares_match_counting_by_hand():
    texts = ["ab, AB ab ab", "", "x" * 5000 + " 12"]
    block = np.concatenate(list(quality.term_shares(pa.array(texts))))
    kind = {c: k for k, cs in enumerate(quality._KINDS) for c in cs}
    for text, row in zip(texts, block, strict=True):
        want = np.zeros(quality.TERMS)
        k = [kind.get(c, 0) for c in text]
        for a, b, c in zip(k, k[1:], k[2:]):
            want[(a * 16 + b) * 16 + c] += 1
        words = text.lower().split()
        want[-3] = 5 * sum(a == b for a, b in zip(words, words[1:]))
        want[-2] = 5 * (len(words) - len(set(words)))
        want[-1] = 1
        assert np.allclose(row, np.sqrt(want / want.sum()), atol=1e-5)


def test_vote_matches_brute_force():
    rng = np.random.default_rng(4)
    vectors = quality._unit(rng.standard_normal((60, 8)))
    labels = rng.integers(0, 2, 60).astype(float)
    model = quality.Model(np.ones(12), rng.standard_normal((12, 8)), vectors, labels)
    shares = rng.random((20, 12))
    for row, got in zip(shares, quality.vote(model, shares), strict=True):
        v = row @ model.axes
        cos = vectors @ (v / np.linalg.norm(v))
        best = np.argsort(-cos)[: quality.NEIGHBOURS]
        weight = np.maximum(cos[best], 1e-6)
        assert abs(got - (weight * labels[best]).sum() / weight.sum()) < 1e-9


def test_held_out_documents(spark, tmp_path):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(10, 90))]
        good = i % 4 > 0
        rows.append((i, " ".join(words) + "." if good else " | ".join(words).upper(), int(good)))
    odd = [(1000, None), (1001, ""), (None, "abc abd."), (1002, "é" * 200_000), (3, rows[3][1])]
    spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(i, t, "x") for i, t in odd],
                          "doc_id long, text string, held_out string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, y) for i, _, y in rows] + [(1000, None)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    got = quality.quality(spark, str(tmp_path)).collect()
    assert len(got) == 405 and all(0 <= r.score <= 1 for r in got)
    truth = {i: y for i, _, y in rows}
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 50 and all(r.predicted == truth[r.doc_id] for r in held)


def test_without_labels(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "a b")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert [r.score for r in quality.quality(spark, str(tmp_path)).collect()] == [0.5]

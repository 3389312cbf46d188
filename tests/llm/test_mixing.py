from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablesync.llm import mixing


def filled_by_rounds(sizes: list[int]) -> list[float]:
    """Shares the total by weight and reshares what lies above the limit, round by round."""
    weights = [mixing.WEIGHTS[i % 3] for i in range(len(sizes))]
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        over = [i for i in open_ if weights[i] * unit > 3 * sizes[i]]
        for i in over or open_:
            targets[i] = 3.0 * sizes[i] if over else weights[i] * unit
        if not over:
            break
        left -= sum(targets[i] for i in over)
        open_ -= set(over)
    return targets


@pytest.mark.parametrize("sizes", [[10, 1000, 900, 5, 7000, 0, 30], [5], [0, 0], [1, 1, 1000000], list(range(1, 40))])
def test_targets_match_resharing_by_rounds(spark, sizes):
    rows = [(f"s{i:02}", n) for i, n in enumerate(sizes)]
    got = mixing.source_targets(spark.createDataFrame(rows, "source string, source_size long"))
    got = [r.target for r in got.orderBy("source").collect()]
    assert got == pytest.approx(filled_by_rounds(sizes))


def test_draws_are_disjoint_and_near_the_target():
    rng = np.random.default_rng(1)
    for case in range(200):
        words = rng.integers(0, 50, rng.integers(1, 60))
        target = float(words.sum() * rng.random() * 3)
        places = mixing.draw_blocks(words, target, [case])
        drawn = [p for own in places for p in own]
        assert sorted(drawn) == list(range(len(drawn))) and max(map(len, places)) <= 3
        taken = sum(int(w) * len(own) for w, own in zip(words, places, strict=True))
        assert abs(taken - target) <= 25 or abs(taken - target) <= words.max() / 2


def test_quotas_add_up_and_mix_evenly():
    quotas = np.array([4000, 1000, 0, 7])
    shards = mixing.split_quotas(quotas, 10, np.random.default_rng(3))
    assert shards.shape == (10, 4) and (shards.sum(axis=0) == quotas).all()
    assert set(shards.sum(axis=1)) <= {500, 501}
    assert abs(shards[:, 0] - 400).max() < 60


ROWS = [(i, "w " * (i % 40), f"s{i % 4}", "x") for i in range(400)]
ODD = [(500, None, "s0", "x"), (501, "a b", None, "x"), (None, "a b c", None, None), (7, "w " * 7, "s3", "x"),
       (502, "long " * 30_000, "s1", "x"), (503, " ", "empty", "x"), (504, "", "void", "x")]


def test_every_document_and_reruns(spark, tmp_path):
    docs = spark.createDataFrame(ROWS + ODD, "doc_id long, text string, source string, shard string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.source_mix(spark, str(tmp_path)).collect()
    assert len(got) == len(ROWS + ODD)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _, _ in ROWS + ODD}
    assert all(r["size"] == size[r.doc_id] and 0 <= r.taken <= 3 * r["size"] for r in got)
    source = {i: s for i, _, s, _ in ROWS + ODD}
    taken, target = Counter(), {}
    for r in got:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in got))
    assert all(abs(taken[s] - target[s]) <= 20 for s in target if s != "s1")
    assert sorted(map(str, got)) == sorted(map(str, mixing.source_mix(spark, str(tmp_path)).collect()))

    mixed = mixing.mix(docs)
    assert mixed.columns == ["doc_id", "text", "source", "shard", "copy"]
    rows, words = mixed.collect(), defaultdict(int)
    for r in rows:
        words[r.doc_id] += size[r.doc_id]
    want = defaultdict(int)
    for r in got:
        want[r.doc_id] += r.taken
    assert {i: n for i, n in words.items() if n} == {i: n for i, n in want.items() if n}
    assert {type(r.shard) for r in rows} == {int}


def test_no_documents(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0

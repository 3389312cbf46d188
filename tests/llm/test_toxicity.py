from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from tablesync.llm import toxicity


def brute_force_segments(scores):
    """Maximal scoring segments by definition: every proper prefix and suffix sums above zero, and the
    segment lies in no longer one with that property."""
    n = len(scores)
    total = np.concatenate([[0], np.cumsum(scores)])
    good = [
        (a, b)
        for a, b in combinations(range(n + 1), 2)
        if all(total[k] > total[a] for k in range(a + 1, b + 1))
        and all(total[k] < total[b] for k in range(a, b))
    ]
    return sorted(
        (a, b) for a, b in good if not any((c, d) != (a, b) and c <= a and b <= d for c, d in good)
    )


def test_segments_match_the_definition():
    rng = random.Random(3)
    for _ in range(300):
        scores = np.array([rng.choice([-3, -2, -1, 1, 2, 4]) + rng.random() / 7 for _ in range(rng.randint(0, 14))])
        found = toxicity.segments(scores)
        assert sorted((a, b) for a, b, _ in found) == brute_force_segments(scores)
        assert all(abs(scores[a:b].sum() - s) < 1e-9 for a, b, s in found)


def _made_up_documents(rng, n):
    """Random texts made up for the test; the toxic ones hold a passage of made-up insults."""
    plain, insults = [f"word{i}" for i in range(300)], ["grobnik", "sklortz", "vrumpel"]
    for i in range(n):
        text = rng.choices(plain, k=rng.randint(20, 80))
        if i % 5 == 0:
            text[10:10] = [rng.choice(insults) + rng.choice(["", "en", "ish"]) for _ in range(6)]
        yield i, " ".join(text), int(i % 5 == 0)


def test_held_out_documents(spark, tmp_path):
    rows = list(_made_up_documents(random.Random(1), 600))
    extra = [(1000, None, 0), (1001, "", 0), (None, "Grobniken, sklortz vrumpelish grobnik!", None), (1002, "word1 " * 30_000, 0)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows + extra + extra[:1]], "doc_id long, text string, score string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, y) for i, _, y in rows + rows[:5]], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    got = toxicity.toxicity(spark, str(tmp_path)).collect()
    assert len(got) == 605
    by_id = {r.doc_id: r for r in got}
    right = [by_id[i].predicted == y for i, _, y in rows if by_id[i].held_out]
    assert len(right) > 150 and np.mean(right) > 0.97
    assert by_id[None].predicted == 1 and not by_id[None].held_out and by_id[None].passages
    assert all(by_id[i].predicted == 0 and 0 <= by_id[i].score <= 1 for i in (1000, 1001, 1002))

    kept = toxicity.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in got if not r.predicted}


def test_no_labels_and_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "a b")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert [r.predicted for r in toxicity.toxicity(spark, str(tmp_path)).collect()] == [0]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert toxicity.drop_toxic(spark, empty, str(tmp_path)).count() == 0

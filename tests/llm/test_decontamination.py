from __future__ import annotations

import random

import pyarrow as pa

from helpers import rows_of
from tablesync.llm import decontamination as leaks


def least_distance(item, text):
    """Edit distance of ``item`` to the nearest part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def changed(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randint(0, 1)] = rng.choice([[], ["zz"], [f"q{at}"]])
    return words


def test_matches_brute_force():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(12)]
    items = [rng.choices(vocabulary, k=rng.randint(3, 30)) for _ in range(25)]
    texts = []
    for _ in range(80):
        text = rng.choices(vocabulary, k=rng.randint(0, 60))
        text[10:10] = changed(rng, rng.choice(items), rng.randint(0, 7))
        texts.append(text)
    matcher = leaks.Matcher(pa.array([" ".join(i) for i in items]))
    got = {(row, item): errors for row, item, errors, _ in matcher.matches(pa.array([", ".join(t) for t in texts]))}
    want = {}
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            errors = least_distance(item, text)
            if len(item) >= 5 and errors <= (int(len(item) * 0.2) if len(item) > 5 else 0):
                want[t, i] = errors
    assert len(want) > 40 and got == want


ITEM = "what is the name of the longest river that flows through seven countries"


def test_tables_with_odd_rows(spark, monkeypatch):
    rows = [(1, f"x. {ITEM.upper()}!!"), (2, ITEM.replace("seven ", "")), (3, None), (4, ""), (5, "the name of the river"),
            (None, ITEM), (1, "clean " * 50_000), (7, f"{ITEM} and {ITEM}")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, contaminated string")
    items = spark.createDataFrame([(9, ITEM), (9, None), (8, "of the"), (7, "")], "item_id long, text string")
    want = [(1, 9, 0, 14), (2, 9, 1, 12), (None, 9, 0, 13), (7, 9, 0, 13)]
    assert rows_of(leaks.find_items(docs, items).collect()) == rows_of(want)
    monkeypatch.setattr(leaks, "BLOCK_CHARACTERS", 30)
    assert rows_of(leaks.find_items(docs, items).collect()) == rows_of(want)
    kept = leaks.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert leaks.find_items(docs, none).count() == 0
    assert leaks.drop_contaminated(docs, none).count() == 1
    assert leaks.drop_contaminated(docs.limit(0), none).count() == 0

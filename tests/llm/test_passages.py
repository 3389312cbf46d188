from __future__ import annotations

import random

import pytest

from tablesync.llm import passages


def by_definition(docs, length):
    """Marks every word of a window that starts in a document with a smaller id."""
    order = lambda i: 2**63 - 1 if i is None else i
    first, out = {}, []
    for i, text in docs:
        words = (text or "").encode().split()
        for s in range(len(words) - length + 1):
            window = tuple(words[s : s + length])
            first[window] = min(first.get(window, order(i)), order(i))
    for i, text in docs:
        words, gone = (text or "").encode().split(), set()
        for s in range(len(words) - length + 1):
            if first[tuple(words[s : s + length])] < order(i):
                gone.update(range(s, s + length))
        out.append((i, b" ".join(w for n, w in enumerate(words) if n not in gone).decode(), len(words), len(gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("length", [1, 3, 13, 30])
def test_matches_the_definition(spark, length):
    rng = random.Random(length)
    pool = [[f"w{rng.randint(0, 400)}" for _ in range(rng.randint(5, 90))] for _ in range(15)]
    docs = []
    for i in range(150):
        words = []
        for _ in range(rng.randint(0, 4)):
            part = rng.choice(pool)
            begin = rng.randint(0, len(part) - 1)
            words += part[begin : begin + rng.randint(1, 60)] + [f"own{rng.random()}"] * rng.randint(0, 3)
        docs.append((rng.randint(0, 140), rng.choice([" ", "\n", " \t"]).join(words)))
    got = passages.delete_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(6), length)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == by_definition(docs, length)


def test_common_passage_and_odd_rows(spark):
    passage = " ".join(f"p{i}" for i in range(70))
    docs = [(i, f"Own {i} {passage} end {i}", "x") for i in range(10, 400)]
    docs += [(400, None, "x"), (401, "", None), (None, passage, "x"), (1, "a\x00b " * 20_000, "x"), (403, "a\x00b " * 20, "x")]
    docs += [(404, passage.upper(), "x"), docs[0], (405, " ".join(passage.split()), "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_words string").repartition(7)
    got = passages.delete_repeated_passages(frame, block=500).collect()
    assert sorted((tuple(r) for r in got), key=repr) == by_definition([d[:2] for d in docs], 13)
    assert passages.delete_repeated_passages(frame.limit(0)).count() == 0

from __future__ import annotations

import random

import pytest

from tablesync.llm import repeated_lines as lines


def by_definition(docs, least):
    """Deletes from each document all runs of lines with enough words that occur at an earlier place."""
    split = [(i, (t or "").split("\n")) for i, t in docs]
    split.sort(key=lambda d: (d[0] is None, d[0] or 0))
    seen, out = {}, {}
    for d, (doc_id, own) in enumerate(split):
        full = [(n, tuple(x.lower().split())) for n, x in enumerate(own) if x.split()]
        gone = set()
        for a in range(len(full)):
            for b in range(a + 1, len(full) + 1):
                run = tuple(w for _, w in full[a:b])
                if sum(map(len, run)) < least:
                    continue
                first = seen.setdefault(run, (d, a, full[b - 1][0] + 1))
                if first[:2] != (d, a):
                    begin = max(full[a][0], first[2]) if first[0] == d else full[a][0]
                    gone.update(range(begin, full[b - 1][0] + 1))
        out[doc_id] = "\n".join(x for n, x in enumerate(own) if n not in gone)
    return out


@pytest.mark.parametrize("seed", range(3))
def test_matches_the_definition(spark, seed):
    rng = random.Random(seed)
    pool = [" ".join(f"w{rng.randint(0, 99)}" for _ in range(rng.randint(0, 6))) for _ in range(12)]
    docs = []
    for i in range(60):
        own = [rng.choice(pool) if rng.random() < 0.7 else f"own{i} line {rng.random()}" for _ in range(rng.randint(0, 9))]
        if i % 5 == 0:
            own[2:2] = [pool[0], pool[1].upper(), "", pool[2], pool[3]]
        docs.append((i, "\n".join(own)))
    got = lines.delete_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), 8)
    assert {r.doc_id: r.text for r in got.collect()} == by_definition(docs, 8)


def test_hot_passage_and_odd_rows(spark):
    passage = "\n".join(" ".join(f"p{i}{j}" for j in range(9)) for i in range(7))
    docs = [(i, f"own {i}\n{passage}\nend {i}", "x") for i in range(300)]
    docs += [(400, None, "x"), (401, "", "x"), (None, passage, "x"), (402, "w " * 50_000, None), (403, "W " * 50_000 + "\nnew", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_lines string").repartition(7)
    got = {r.doc_id: r for r in lines.delete_repeated_lines(frame).collect()}
    assert len(got) == len(docs)
    assert got[0].text == docs[0][1] and all(got[i].text == f"own {i}\nend {i}" for i in range(1, 300))
    assert (got[5].n_lines, got[5].n_deleted) == (9, 7)
    assert got[400].text is None and got[401].text == "" and got[None].text == ""
    assert got[402].n_deleted == 0 and got[403].text == "new"
    assert lines.delete_repeated_lines(frame.limit(0)).count() == 0

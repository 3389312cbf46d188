from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa

from tablesync.llm import near_copies
from tablesync.llm.components import components


def shingle_counts(text: str) -> Counter:
    words = text.lower().split()
    if len(words) < 5:
        return Counter([tuple(words)] if words else [])
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def weighted_jaccard(a: Counter, b: Counter) -> float:
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def edited(rng, words, share):
    """A made-up near copy: some words of the text are replaced."""
    return [w if rng.random() > share else f"new{rng.randint(0, 99999)}" for w in words]


def test_signatures_estimate_weighted_jaccard():
    rng = random.Random(0)
    base = [f"w{rng.randint(0, 50)}" for _ in range(300)]
    texts = [" ".join(base), " ".join(edited(rng, base, 0.03)), " ".join(base[:200]), " ".join(base * 3)]
    signed = []
    near = near_copies.COMPONENTS
    near_copies.COMPONENTS = 4000  # a long signature makes the estimate sharp
    try:
        for shingles, counts, row, rows in near_copies.multisets(pa.array(texts)):
            signed.extend(near_copies.signatures(shingles, counts, row, rows))
    finally:
        near_copies.COMPONENTS = near
    for i, j in combinations(range(len(texts)), 2):
        want = weighted_jaccard(shingle_counts(texts[i]), shingle_counts(texts[j]))
        assert abs((signed[i] == signed[j]).mean() - want) < 0.035


def test_similarity_matches_counting():
    rng = np.random.default_rng(1)
    for _ in range(100):
        a, b = (np.sort(rng.integers(0, 9, rng.integers(1, 20))).astype(np.uint32) for _ in range(2))
        want = weighted_jaccard(Counter(a.tolist()), Counter(b.tolist()))
        assert abs(near_copies.similarity(a, b) - want) < 1e-12


def test_components_match_union_find(spark):
    rng = random.Random(2)
    links = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(170)]
    links += [(i, i + 1) for i in range(1000, 1060)] + [(2000, i) for i in range(2001, 2200)]
    parent: dict[int, int] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a != b:
            lo, hi = sorted((find(a), find(b)))
            parent[hi] = lo
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {x: find(x) for x in parent} and len(got) == len(parent)


def test_groups_match_all_pairs(spark, tmp_path):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randint(0, 5000)}" for _ in range(rng.randint(40, 300))]
        texts += [base] + [edited(rng, base, 0.01) for _ in range(rng.randint(0, 5))]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(500, None), (501, ""), (502, "one two"), (503, "ONE  two"), (504, "one three"), (505, "x " * 20_000)]
    rows += [(None, rows[0][1]), (0, rows[0][1].upper()), (0, rows[0][1].upper())]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, class_id string")
    got = near_copies.group_near_copies(docs).collect()
    assert len(got) == len(rows)

    counts = [shingle_counts(t or "") for _, t in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if counts[i] == counts[j] or weighted_jaccard(counts[i], counts[j]) >= 0.8:
            group = [group[i] if g == group[j] else g for g in group]
    want = defaultdict(list)
    for (doc_id, _), g in zip(rows, group, strict=True):
        want[g].append(doc_id)
    found = defaultdict(list)
    for r in got:
        found[r.class_id].append(r.doc_id)
        assert r.class_size == sum(x.class_id == r.class_id for x in got)
    def order(ids):
        return sorted(ids, key=str)

    assert sorted(map(order, found.values()), key=str) == sorted(map(order, want.values()), key=str)

    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(found)


def test_letters_of_one_template(spark):
    """Made-up letters that share a template just below the threshold; some pairs are a little closer."""
    rng = random.Random(4)
    template = [f"t{i}" for i in range(354)]
    letters = []
    for i in range(500):
        own = [f"own{i}x{j}" for j in range(46)]
        letters.append(template + own)
        if i < 150:
            letters.append(template + own[:9] + [f"pair{i}x{j}" for j in range(37)])
    rng.shuffle(letters)
    texts = [" ".join(x) for x in letters]
    first = Counter(x[354] for x in letters)
    a, b = (shingle_counts(" ".join(x)) for x in (template + ["a"] * 46, template + ["b"] * 46))
    assert 0.75 < weighted_jaccard(a, b) < 0.8
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_copies.group_near_copies(docs).collect()
    assert {r.doc_id: r.class_size for r in got} == {i: first[x[354]] for i, x in enumerate(letters)}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_copies.drop_near_copies(docs).count() == 0

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablesync.llm import katz


def made_up_texts(n, seed=7):
    rng = random.Random(seed)
    common = [f"c{i}" for i in range(30)]
    return [
        " ".join(rng.choice(common[: rng.randint(1, 30)]) if rng.random() < 0.8 else f"r{rng.randint(0, 900)}"
                 for _ in range(rng.randint(0, 40)))
        for _ in range(n)
    ]


class Reference:
    """The same model with dictionaries, word by word."""

    def __init__(self, texts, vocabulary):
        self.split = lambda t: t.lower().split() + [None]
        self.n = Counter(w for t in texts for w in self.split(t))
        self.total = sum(self.n.values())
        by_count = Counter(self.n.values())
        least, used = self.total + 1, 0
        for c in sorted(by_count, reverse=True):
            used += by_count[c]
            if used > vocabulary:
                break
            least = c
        self.numbered = {w for w, c in self.n.items() if c >= least}
        self.d1 = self.factors(by_count)
        free = sum((1 - self.d1[r]) * r * by_count[r] for r in range(1, 6))
        self.size = self.total + (free == 0)
        self.unseen = (free or 1) / self.size
        pairs = Counter(p for t in texts for p in self.pairs(t))
        self.d2 = self.factors(Counter(pairs.values()))
        self.after = defaultdict(dict)
        for (h, w), c in pairs.items():
            self.after[h][w] = c

    @staticmethod
    def factors(types):
        return dict(enumerate(katz.discounts(np.array([0] + [types[r] for r in range(1, 7)])), 1))

    def group(self, w):
        return w if w in self.numbered else "<other>"

    def pairs(self, text):
        groups = [self.group(w) for w in self.split(text)]
        return list(zip([self.group(None)] + groups, groups))

    def p_word(self, w):
        c = self.n.get(w, 0)
        return c * self.d1.get(c, 1) / self.size if c else self.unseen

    def p_group(self, g):
        return self.p_word(g) if g != "<other>" else 1 - sum(map(self.p_word, self.numbered))

    def p_after(self, h, g):
        seen = self.after.get(h)
        if not seen:
            return self.p_group(g)
        free = sum((1 - self.d2.get(c, 1)) * c for c in seen.values())
        size = sum(seen.values()) + (free == 0)
        if g in seen:
            return seen[g] * self.d2.get(seen[g], 1) / size
        return (free or 1) / size / (1 - sum(map(self.p_group, seen))) * self.p_group(g)

    def score(self, text):
        total = 0.0
        for w, (h, g) in zip(self.split(text), self.pairs(text)):
            total += math.log10(self.p_after(h, g))
            if g == "<other>":
                total += math.log10(self.p_word(w) / self.p_group(g))
        return total


@pytest.mark.parametrize("vocabulary", [60, 1 << 19])
def test_matches_dictionaries(spark, tmp_path, monkeypatch, vocabulary):
    monkeypatch.setattr(katz, "VOCABULARY", vocabulary)
    rows = list(enumerate(made_up_texts(300)))
    rows += [(400, None), (401, ""), (None, "C1 c2 never-seen"), (5, rows[5][1]), (402, "c1 " * 20_000)]
    spark.createDataFrame([(i, t, 1.0) for i, t in rows], "doc_id long, text string, score double").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = katz.text_probabilities(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    held = {i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    model = Reference([t or "" for i, t in rows if not held[i]], vocabulary)
    assert any(held.values())
    texts = dict(rows)
    for r in got:
        words = model.split(texts[r.doc_id] or "")
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(words), model.total)
        assert r.n_known == sum(w in model.n for w in words)
        unit = model.total + len(model.n) + 1
        assert r.base_score == pytest.approx(sum(math.log10((model.n[w] + 1) / unit) for w in words), rel=1e-9)
        assert r.score == pytest.approx(model.score(texts[r.doc_id] or ""), rel=1e-6)


def test_distributions_add_up_to_one():
    model = Reference(made_up_texts(80), 40)
    groups = sorted(model.numbered, key=str) + ["<other>"]
    for h in groups:
        assert sum(model.p_after(h, g) for g in groups) == pytest.approx(1)


def test_few_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert katz.score(docs, docs.limit(0)).first().n_known == 0
    assert katz.score(docs.limit(0), docs.limit(0)).count() == 0

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tablesync.llm import collocations
from tablesync.llm.phrase_index import PhraseIndex


def by_definition(docs, longest, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {
            p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and a >= f[p[i:j]]
        }
        found = []
        for p, a in frequent.items():
            if p not in inside:
                cuts = [(1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [
            (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
            for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1)
        ]
    return sorted(rows)


def test_index_counts_all_phrases():
    rng = np.random.default_rng(1)
    sequence = rng.integers(0, 4, 500)
    found = {tuple(w): n for words, counts in PhraseIndex(sequence, 5).phrases() for w, n in zip(words.tolist(), counts.tolist(), strict=True)}
    expected = Counter(tuple(sequence[i : i + k].tolist()) for k in range(1, 6) for i in range(501 - k))
    assert found == {p: n for p, n in expected.items() if 0 not in p}


def test_matches_the_definition(spark):
    rng = random.Random(3)
    fixed = ["as well as", "New York City Hall", "in front of the house", "naïve Bayes", "\x00 b"]
    docs = []
    for _ in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else f"w{int(rng.expovariate(0.1))}" for _ in range(rng.randint(0, 40))]
        docs.append(("".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for p in parts), rng.choice(["en", "de", None, "und"])))
    docs += [(None, "en"), ("", "fr"), ("ha " * 5000, "it"), docs[0], docs[0]]
    frame = spark.createDataFrame([(t, lang, 1) for t, lang in docs], "text string, lang string, n int").repartition(4)
    got = collocations.collocations(frame, 5, 8, 40, block=700, filter_bits=1 << 9)
    assert sorted(tuple(r) for r in got.collect()) == by_definition(docs, 5, 8, 40)
    assert collocations.collocations(frame.limit(0)).count() == 0

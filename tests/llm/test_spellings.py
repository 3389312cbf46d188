from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from tablesync.llm import spellings


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def by_definition(counts, times):
    near = {w: [x for x in counts if one_letter_apart(w, x)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best is not None and counts[best] >= times * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, n, len(near[w]), counts.get(forms[w])))
    return rows


def words_by_definition(docs, letters, least):
    found = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            found[run] += len(run) >= letters
    return {w: n for w, n in found.items() if n >= least}


def test_variants_match_the_definition(spark):
    rng = random.Random(5)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(3, 7))): rng.choice([1, 2, 9, 10, 25, 300]) for _ in range(700)}
    counts |= {"a" * k: 3**k for k in range(1, 20)} | {"": 4, "x": 40, "long" * 3000: 2, "long" * 3000 + "s": 50}
    words = spark.createDataFrame(list(counts.items()), "word string, n int").repartition(5)
    assert {tuple(r) for r in spellings.spelling_variants(words).collect()} == by_definition(counts, 10)
    assert spellings.spelling_variants(words.limit(0)).count() == 0


def test_words_of_texts(spark):
    rng = random.Random(6)
    pool = ["Garden", "gardÉn", "Müller", "a", "thewholething", "naïveté", "x×y", "日本go"]
    docs = [(i, " ".join(rng.choice(pool) + rng.choice("-., \n0") for _ in range(200))) for i in range(80)]
    docs += [(None, "Garden garden"), (900, None), (901, ""), (902, "w" * 70_000), (902, "w" * 70_000), docs[0]]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, word string").repartition(3)
    got = {r.word: r.n for r in spellings.corpus_words(frame, 5, 2).collect()}
    assert got == words_by_definition(docs, 5, 2)
    assert spellings.corpus_words(frame.limit(0)).count() == 0


def test_no_search_state_is_gathered_on_the_driver(spark, capsys):
    words = spark.createDataFrame([("garden",), ("gardens",)], "word string")
    spellings.near_words(words).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

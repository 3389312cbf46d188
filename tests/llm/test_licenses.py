from __future__ import annotations

import os
import random

import duckdb
import pytest

from helpers import rows_of
from tablesync.llm import licenses


def test_hundreds_of_rules_with_their_keywords():
    assert len(licenses.RULES) > 200
    assert len({(r.label, r.pattern.pattern) for r in licenses.RULES}) == len(licenses.RULES)


@pytest.mark.parametrize(("text", "labels"), [
    ("Released under the MIT License.", {"mit"}),
    ("This work is licensed under the GNU General Public License, version 3.", {"gpl-3"}),
    ("GNU Lesser General Public License v2.1 or later", {"lgpl-2.1-or-later"}),
    ("GPL-2.0-only", {"gpl-2-only"}),
    ("Creative Commons Attribution-NonCommercial 4.0 International", {"cc-by-nc-4.0"}),
    ("licensed under CC BY-NC-SA 3.0!", {"cc-by-nc-sa-3.0"}),
    ("Mozilla Public License, version 2.0 and the BSD 3-Clause license", {"mpl-2", "bsd-3"}),
    ("GPLv2", {"gpl-2"}),
    ("GPLv3 or later, parts LGPLv2.1", {"gpl-3-or-later", "lgpl-2.1"}),
    ("Apache-2.0, or the Apache 2 license", {"apache-2"}),
    ("Apache License, Version 2.0", {"apache-2"}),
    ("the Apache helicopter landed; see /etc/apache2/conf and Apache 2.4", set()),
    ("submit licenses to apaches", set()),
    ("", set()),
])
def test_detections(text, labels):
    assert {r.label for _, _, r in licenses.detect(licenses.plain_words(text.encode()))} == labels


@pytest.mark.parametrize(("terms", "label"), [
    ("GNU General Public License as published by the Free Software Foundation; either version 2 of the License,", "gpl-2"),
    ("GNU Lesser General Public License as published by the\n * Free Software Foundation; either version 2.1 of the License,", "lgpl-2.1"),
    ("GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License,", "agpl-3"),
    ("GNU Free Documentation License, Version 1.3", "gfdl-1.3"),
    ("LaTeX Project Public License, either version 1.3 of this license", "lppl-1.3"),
])
def test_standard_notices(terms, label):
    for end, kind in ((" or (at your option) any later version.", "or-later"), (" only.", "only")):
        found = licenses.detect(licenses.plain_words(f"under the terms of the {terms}{end}".encode()))
        assert [(r.label, r.priority) for _, _, r in found] == [(f"{label}-{kind}", licenses.GRANT)]


def test_suppression_matches_brute_force():
    rng = random.Random(5)
    pieces = ["gnu", "general public license", "version", "v", "2", "3", "0", "1", "or later", "mit license",
              "apache license", "cc by nc", "sa", "4 0", "creative commons attribution", "x"]
    for _ in range(300):
        words = licenses.plain_words(" ".join(rng.choices(pieces, k=12)).encode())
        every = {(m.start(), m.end(), r) for r in licenses.RULES if r.keyword in words for m in r.pattern.finditer(words)}
        want = {
            (a, b) for a, b, r in every
            if not any(c <= a and b <= d and s.priority >= r.priority and (c, d) != (a, b) for c, d, s in every)
        }
        assert {(a, b) for a, b, _ in licenses.detect(words)} == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_grant_phrases_match_sql(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = licenses.license_statements(spark, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    want = con.sql(licenses.GRANT_PHRASES_SQL).fetchall()
    base = got.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert rows_of(base.collect()) == rows_of(want)


def test_odd_rows(spark, tmp_path):
    rows = [(1, None), (2, ""), (None, "UNDER the\nMIT--license under the mit license"), (4, "é\u00a0é a"), (4, "cc by nc " * 9000)]
    spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, labels string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r.n_words: r for r in licenses.license_statements(spark, str(tmp_path)).collect()}
    assert len(got) == 4  # the null and the empty text both have no words
    assert (got[0].labels, got[0].score, got[0].first_word) == ("", 0.0, None)
    assert (got[8].n_base, got[8].first_word, got[8].last_word, got[8].labels) == (2, 0, 4, "mit")
    assert (got[27000].n_base, got[27000].last_word) == (9000, 26997)
    assert got[2].n_base == 0


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert licenses.license_statements(spark, str(tmp_path)).count() == 0

from __future__ import annotations

import duckdb
import pandas as pd

from tablesync.llm import exact_copies
from helpers import rows_of


def test_matches_sql_on_ties_empty_texts_and_a_hot_group(spark, tmp_path):
    rows = [(i, "hot text", "a") for i in range(100, 400)]
    rows += [(1, "a b", "x"), (2, "ab", None), (3, "A b", "x"), (4, None, "x"), (5, "", "x"), (6, " \t", "x")]
    rows += [(7, "é è", "x"), (8, "éè", "x"), (9, "w" * 100_000, "x"), (10, "w" * 100_000 + "\n", "x")]
    rows += [(11, "nbsp\u00a0x", "x"), (12, "nbspx", "x"), (13, "twice", "x"), (13, "twice", "x"), (None, "ab", "x")]
    documents = pd.DataFrame(rows, columns=["doc_id", "text", "part"]).astype({"doc_id": "Int64"})
    spark.createDataFrame(rows, "doc_id long, text string, part string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    got = exact_copies.exact_duplicates(spark, str(tmp_path))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    want = duckdb.sql(exact_copies.EXACT_DUPLICATES_SQL).fetchall()
    assert len(documents) == len(want)
    assert rows_of(got.collect()) == rows_of(want)


def test_drop_copies_keeps_rows_and_clashing_columns(spark):
    rows = [(1, "a  b", "k1", 5), (2, "a b", "k2", 6), (3, None, "k3", 7), (4, "", None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string, part int")
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert rows_of(kept.collect()) == [(1, "a  b", "k1", 5), (3, None, "k3", 7)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies.drop_copies(docs).count() == 0

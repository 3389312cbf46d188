from __future__ import annotations

import random

import corpus_pipeline
from tablesync.llm import frames

ITEM = "what is the name of the longest river that flows through seven countries"


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    # Made-up texts; the insults are invented words.
    texts = [" ".join(f"w{rng.randint(0, 400)}" for _ in range(60)) for _ in range(300)]
    for i in range(0, 300, 6):
        texts[i] = " ".join(rng.choice(["grobnik", "sklortz", "vrumpel"]) for _ in range(9)) + " " + texts[i]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts)]
    clean = texts[1].split()
    rows += [(1001, "  " + texts[1], "s1"), (1002, " ".join(clean[:30] + ["x"] + clean[31:] + clean[:40]), "s1")]
    rows += [(1003, " ".join([*clean[:-1], "changed"]), "s1"), (1004, f"{' '.join(texts[2].split()[::-1])} {ITEM}", "s2"), (1005, None, None), (None, "no id", "s0")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = frames.documents(spark, str(tmp_path))
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = frames.saved(stage(spark, docs, str(tmp_path)), "stage")
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert docs.columns == columns or name == "source mix"
    everything = {i for i, *_ in rows}
    toxic, exact, near, leaks, mixed = left
    assert everything - toxic == set(range(0, 300, 6))
    assert toxic - exact == {1}  # the copy with more white space is the longer text
    assert exact - near == {1003}
    assert near - leaks == {1004}
    assert mixed <= leaks and len(mixed) > 100
    assert {"shard", "copy"} <= set(docs.columns)

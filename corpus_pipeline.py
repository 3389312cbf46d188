"""Prepare the documents of a corpus for training: filter, deduplicate, decontaminate and mix them.

``STAGES`` names the steps in order. Each takes (spark, docs, folder), works on all rows its predecessor
kept and returns a DataFrame; ``folder`` holds the tables that a step reads besides, the labels and the
benchmark. All steps but the last return the columns of the documents. ``run`` writes each result as
Parquet and reads it back before the next step, so a lost executor never repeats an earlier step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.llm.decontamination import drop_contaminated
from tablesync.llm.exact_copies import drop_copies
from tablesync.llm.frames import documents, saved
from tablesync.llm.mixing import mix
from tablesync.llm.near_copies import drop_near_copies
from tablesync.llm.toxicity import drop_toxic
from tablesync.sources.tables import load_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that a classifier learnt from the labels calls toxic."""
    return drop_toxic(spark, docs, folder)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose texts are equal up to white space."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_copies(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that hold an item of the benchmark."""
    return drop_contaminated(docs, load_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed to their target weights, in shuffled shards."""
    return mix(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_items),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

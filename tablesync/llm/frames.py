"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.session import new_workspace
from tablesync.sources.tables import load_table


#: Rows that Spark hands to Python at once. Texts are long, and each task holds a batch on both sides.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to ``BATCH_ROWS`` rows, unless they are smaller already."""
    rows = int(spark.conf.get(_BATCH_SETTING))
    if rows <= 0 or rows > BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, BATCH_ROWS)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    use_small_batches(spark)
    return load_table(spark, folder, "documents")


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor costs them a file read and not the work before it.
    """
    path = f"{new_workspace(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null becomes empty) and all other columns inside one struct ``rest``.

    With the other columns out of the way, an operator can name its own columns freely.
    """
    use_small_batches(docs.sparkSession)
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.struct(F.isnull("text").alias("text is null"), *rest).alias("rest"),
    )


def unfold(df: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of a folded frame with their original columns."""
    own = {"doc_id": F.col("doc_id"), "text": F.when(~F.col("rest")["text is null"], F.col("text")).alias("text")}
    return df.select(*[own[c] if c in own else F.col("rest")[c].alias(c) for c in columns])


def with_columns_of_text(
    df: DataFrame,
    make: Callable[..., list[pa.Array]],
    fields: str,
    keep_text: bool = True,
    inputs: tuple[str, ...] = ("text",),
) -> DataFrame:
    """``df`` with the columns that ``make`` derives from each batch of ``inputs``, in Arrow batches.

    ``fields`` is their DDL schema. Without ``keep_text`` the texts aren't sent back from Python.
    """
    added = T.StructType.fromDDL(fields)
    kept = [f for f in df.schema.fields if keep_text or f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[f.name] for f in kept] + make(*[batch[c] for c in inputs])
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in kept] + added.names)

    return df.mapInArrow(run, T.StructType(kept + added.fields))


def labelled(
    spark: SparkSession, folder: str, label: str, folds: int, held_out: int, most: int
) -> DataFrame:
    """About ``most`` texts at most with their 0/1 ``label``, none of the held-out fold; see ``in_fold``.

    Of more labels a share is chosen by a hash of ``doc_id``. That bounds the labels, so they are
    broadcast and the texts stay where they are. A document labelled twice has the larger label.
    """
    labels = load_table(spark, folder, "labels").groupBy("doc_id").agg(F.max(label).alias("label"))
    labels = labels.filter(F.col("label").isNotNull() & ~in_fold(folds, held_out))
    share = int(min(most / max(labels.count(), 1), 1.0) * 1_000_000)
    labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return docs.join(F.broadcast(labels), "doc_id")


def in_fold(folds: int, fold_number: int) -> Column:
    """Whether crc32 of the ``doc_id`` as text leaves ``fold_number``; false for a null ``doc_id``."""
    fold_of = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return F.coalesce(fold_of == fold_number, F.lit(False))

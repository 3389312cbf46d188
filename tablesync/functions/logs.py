"""Reading the migration's run logs as a table.

A log entry starts with a header line ``YYYY-MM-DD HH:MM:SS - LEVEL - logger > message``, the level and
logger padded with leading spaces. SQL text and tracebacks continue on the following lines, up to the
next header. Lines before a file's first header belong to no entry.

Lines are attached to their header without gathering a whole file into one task: each file is cut into
blocks of consecutive line numbers, a running maximum finds the last header inside a block, and a small
per-block table carries the last header of earlier blocks into blocks that start mid-entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) - (\s*\S+) - (\s*\S+) > (.*)$"
ERROR_LEVELS = ("ERROR", "CRITICAL")


def log_headers(run_log: DataFrame) -> DataFrame:
    """``log_file, line_no, ts, level, logger, rest`` for every header line."""
    lines = run_log.select("log_file", "line_no", "line").distinct()
    return lines.where(F.col("line").rlike(HEADER)).select(
        "log_file",
        "line_no",
        F.regexp_extract("line", HEADER, 1).try_cast(T.TimestampNTZType()).alias("ts"),
        F.trim(F.regexp_extract("line", HEADER, 2)).alias("level"),
        F.trim(F.regexp_extract("line", HEADER, 3)).alias("logger"),
        F.regexp_extract("line", HEADER, 4).alias("rest"),
    )


def assign_entries(run_log: DataFrame, block_lines: int = 100_000) -> DataFrame:
    """``log_file, line_no, line, is_header, entry_line``: each line with its entry's header line.

    ``entry_line`` is NULL for lines before a file's first header.
    """
    lines = (
        run_log.select("log_file", "line_no", "line")
        .distinct()
        .withColumn("is_header", F.col("line").rlike(HEADER))
        .withColumn("block", F.floor((F.col("line_no") - 1) / F.lit(block_lines)))
    )
    in_block = Window.partitionBy("log_file", "block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lines = lines.withColumn("_local", F.max(F.when(F.col("is_header"), F.col("line_no"))).over(in_block))
    earlier = Window.partitionBy("log_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        lines.where(F.col("is_header"))
        .groupBy("log_file", "block")
        .agg(F.max("line_no").alias("_last"))
        .unionByName(lines.select("log_file", "block", F.lit(None).cast("bigint").alias("_last")).distinct())
        .groupBy("log_file", "block")
        .agg(F.max("_last").alias("_last"))
        .withColumn("_carry", F.max("_last").over(earlier))
        .select("log_file", "block", "_carry")
    )
    return lines.join(carry, ["log_file", "block"], "left").select(
        "log_file",
        "line_no",
        "line",
        "is_header",
        F.coalesce(F.col("_local"), F.col("_carry")).cast("bigint").alias("entry_line"),
    )


def parse_run_log(run_log: DataFrame, block_lines: int = 100_000) -> DataFrame:
    """One row per log entry: ``log_file, line_no, ts, level, logger, message``.

    The message is the header's text followed by each continuation line, joined by line breaks, with
    trailing empty lines dropped; case and Unicode are kept.
    """
    members = assign_entries(run_log, block_lines).where(F.col("entry_line").isNotNull())
    continuation = F.when(F.col("line_no") != F.col("entry_line"), F.struct("line_no", "line"))
    grouped = members.groupBy("log_file", "entry_line").agg(
        F.max(F.when(F.col("line_no") == F.col("entry_line"), F.col("line"))).alias("header"),
        F.array_sort(F.collect_list(continuation)).alias("cont"),
    )
    body = F.concat_ws("\n", F.regexp_extract("header", HEADER, 4), F.transform("cont", lambda x: x["line"]))
    return grouped.select(
        "log_file",
        F.col("entry_line").alias("line_no"),
        F.regexp_extract("header", HEADER, 1).try_cast(T.TimestampNTZType()).alias("ts"),
        F.trim(F.regexp_extract("header", HEADER, 2)).alias("level"),
        F.trim(F.regexp_extract("header", HEADER, 3)).alias("logger"),
        F.regexp_replace(body, r"\n+\z", "").alias("message"),
    )


def log_errors_by_run(run_log: DataFrame) -> DataFrame:
    """Per log file with entries: entries, errors, warnings, and the first and last entry time."""
    headers = log_headers(run_log)
    return headers.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("level").isin(*ERROR_LEVELS)).alias("errors"),
        F.count_if(F.col("level") == "WARNING").alias("warnings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )

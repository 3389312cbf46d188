"""Run-log parsing: entries, multi-line messages, and entries that cross block boundaries."""

from __future__ import annotations

import datetime as dt

from helpers import rows_of
from tablesync.functions.logs import HEADER, log_errors_by_run, parse_run_log

# Made-up log lines for the test.
LINES = [
    ("a.log", 1, "orphan line before any header"),
    ("a.log", 2, "2024-01-01 10:00:00 -    ERROR -   __main__ > failed"),
    ("a.log", 3, "    Traceback (most recent call last):"),
    ("a.log", 4, ""),
    ("a.log", 5, "2024-01-01 10:00:05 -  WARNING -     loader > slow: ünïcode"),
    ("a.log", 6, ""),
    ("a.log", 7, "   "),
    ("a.log", 8, ""),
    ("a.log", 9, "2024-01-01 10:00:09 -     INFO -     loader > "),
    ("a.log", 10, "2024-01-01 10:00:1"),
    ("b.log", 1, "2024-02-01 00:00:00 - CRITICAL -          x > boom"),
    ("b.log", 1, "2024-02-01 00:00:00 - CRITICAL -          x > boom"),
]

EXPECTED = [
    ("a.log", 2, dt.datetime(2024, 1, 1, 10, 0, 0), "ERROR", "__main__", "failed\n    Traceback (most recent call last):"),
    ("a.log", 5, dt.datetime(2024, 1, 1, 10, 0, 5), "WARNING", "loader", "slow: ünïcode\n\n   "),
    ("a.log", 9, dt.datetime(2024, 1, 1, 10, 0, 9), "INFO", "loader", "\n2024-01-01 10:00:1"),
    ("b.log", 1, dt.datetime(2024, 2, 1), "CRITICAL", "x", "boom"),
]


def frame(spark, lines):
    return spark.createDataFrame(lines, "log_file string, line_no bigint, line string")


def test_parse_run_log(spark):
    assert rows_of(parse_run_log(frame(spark, LINES)).collect()) == rows_of(EXPECTED)


def test_entries_cross_blocks(spark):
    for block in (1, 2, 3, 4):
        assert rows_of(parse_run_log(frame(spark, LINES), block_lines=block).collect()) == rows_of(EXPECTED)


def test_log_errors_by_run(spark):
    got = rows_of(log_errors_by_run(frame(spark, LINES)).collect())
    assert got == rows_of(
        [
            ("a.log", 3, 1, 1, dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10, 0, 9)),
            ("b.log", 1, 1, 0, dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 1)),
        ]
    )


def test_header_pattern_needs_the_separators():
    import re

    assert re.match(HEADER, "2024-01-01 10:00:00 - INFO - x > m")
    assert not re.match(HEADER, "2024-01-01 10:00:00 INFO x m")

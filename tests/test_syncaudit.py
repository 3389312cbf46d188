"""Audits of the sync's own records, checked against brute-force versions on small rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import types as T

from helpers import rows_of
from tablesync.operators.syncaudit import (
    lag_by_month,
    repeated_sync_files,
    stage_orphans,
    staged_file_summary,
    watermark_gaps,
)

HISTORY = T.StructType(
    [
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("load_type", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("rows_updated", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

D = dt.datetime


def _history_rows():
    # Made-up history: a replayed file, a file run three times with one real second sync, a file run
    # once, two runs logged at the same time, an unreadable count and an unreadable time.
    return [
        ("s", "t", "INCREMENTAL", "stage/s/t/a", 10, 5, D(2024, 1, 1, 8)),
        ("s", "t", "INCREMENTAL", "stage/s/t/a", 0, 15, D(2024, 1, 1, 9)),
        ("s", "t", "INCREMENTAL", "stage/s/t/b", 4, 1, D(2024, 1, 2)),
        ("s", "t", "INCREMENTAL", "stage/s/t/b", 0, 5, D(2024, 1, 3)),
        ("s", "t", "INCREMENTAL", "stage/s/t/b", 2, 3, D(2024, 1, 4)),
        ("s", "t", "INCREMENTAL", "stage/s/t/c", 7, 0, D(2024, 1, 5)),
        ("s", "u", "INCREMENTAL", "stage/s/u/d", 0, 9, D(2024, 2, 1)),
        ("s", "u", "INCREMENTAL", "stage/s/u/d", 6, 3, D(2024, 2, 1)),
        ("s", "u", "INCREMENTAL", "stage/s/u/e", None, 4, D(2024, 2, 2)),
        ("s", "u", "INCREMENTAL", "stage/s/u/e", 0, 4, None),
        ("s", "u", "INITIAL", "stage/s/u/f", 3, None, D(2024, 1, 1)),
        ("s", "u", "INITIAL", "stage/s/u/f", 3, None, D(2024, 1, 1)),
    ]


def _brute_repeated(rows):
    groups = defaultdict(list)
    for r in rows:
        if r[2] == "INCREMENTAL":
            groups[(r[0], r[1], r[3])].append(r)
    out = []
    for key, runs in groups.items():
        if len(runs) < 2:
            continue

        def order(r):
            ins, upd, at = r[4], r[5], r[6]
            return (at is None, at or D.min, ins is None, -(ins or 0), upd is None, upd or 0)

        runs = sorted(runs, key=order)
        first, later = runs[0], runs[1:]
        fi, fu = first[4], first[5]
        total = None if fi is None or fu is None else fi + fu
        replayed = all((r[4] or 0) == 0 and total is not None and r[5] == total for r in later)
        times = [r[6] for r in runs if r[6] is not None]
        out.append(
            (
                *key,
                len(runs),
                min(times) if times else None,
                max(times) if times else None,
                fi,
                fu,
                sum(r[4] or 0 for r in later),
                sum(r[5] or 0 for r in later),
                replayed,
            )
        )
    return out


def test_repeated_sync_files_matches_brute_force(spark):
    rows = _history_rows()
    got = repeated_sync_files(spark.createDataFrame(rows, HISTORY))
    assert got.columns == [
        "schema_name", "table_name", "file_name", "runs", "first_loaded_at", "last_loaded_at",
        "first_rows_inserted", "first_rows_updated", "later_rows_inserted", "later_rows_updated", "replayed",
    ]
    assert rows_of(got.collect()) == rows_of(_brute_repeated(rows))
    flags = {r["file_name"]: r["replayed"] for r in got.collect()}
    assert flags == {"stage/s/t/a": True, "stage/s/t/b": False, "stage/s/u/d": True, "stage/s/u/e": False}


STAGED = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
    ]
)

UTC = dt.timezone.utc


def _staged(spark):
    # Made-up staged rows of two tables, one of them with a missing cursor.
    rows = [
        (1, D(2024, 1, 2, tzinfo=UTC), 1, "gs://bkt/S/T/t-INC-1.parquet"),
        (2, D(2024, 1, 3, tzinfo=UTC), 1, "gs://bkt/S/T/t-INC-1.parquet"),
        (3, D(2023, 12, 31, tzinfo=UTC), 2, "gs://bkt/S/T/t-INC-2.parquet"),
        (4, None, 2, "gs://bkt/S/T/t-INC-2.parquet"),
        (5, D(2024, 3, 1, tzinfo=UTC), 1, "gs://bkt/s/v/v-INC-1.parquet"),
    ]
    return spark.createDataFrame(rows, STAGED)


def test_stage_orphans_lists_unmerged_files(spark):
    history = spark.createDataFrame(
        [
            ("S", "T", "INCREMENTAL", "gs://bkt/S/T/t-INC-1.parquet", 2, 0, D(2024, 1, 4)),
            ("s", "v", "INITIAL", "gs://bkt/s/v/v-INC-1.parquet", 1, None, D(2024, 1, 4)),
        ],
        HISTORY,
    )
    got = stage_orphans(staged_file_summary(_staged(spark), "updated_at"), history).collect()
    assert rows_of(got) == rows_of(
        [
            ("S", "T", 2, "gs://bkt/S/T/t-INC-2.parquet", 2, D(2023, 12, 31), D(2023, 12, 31)),
            ("s", "v", 1, "gs://bkt/s/v/v-INC-1.parquet", 1, D(2024, 3, 1), D(2024, 3, 1)),
        ]
    )


STATE = T.StructType(
    [
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("ts_column", T.StringType()),
        T.StructField("last_export_date", T.TimestampNTZType()),
        T.StructField("copy_done", T.BooleanType()),
        T.StructField("incremental", T.BooleanType()),
    ]
)


def test_watermark_gaps_counts_rows_past_the_watermark(spark):
    state = spark.createDataFrame(
        [
            ("s", "t", "updated_at", D(2024, 1, 1), True, True),
            ("s", "v", "updated_at", D(2024, 3, 1), True, True),
            ("s", "w", "updated_at", D(2024, 1, 1), True, True),
            ("s", "x", "updated_at", D(2024, 1, 1), False, True),
        ],
        STATE,
    )
    history = spark.createDataFrame(
        [
            ("S", "T", "INCREMENTAL", "gs://bkt/S/T/t-INC-0.parquet", 1, 0, D(2023, 12, 1)),
            ("s", "t", "INCREMENTAL", "gs://bkt/S/T/t-INC-0.parquet", 0, 1, D(2023, 12, 2)),
        ],
        HISTORY,
    )
    got = watermark_gaps(state, _staged(spark), "updated_at", history).collect()
    assert rows_of(got) == rows_of(
        [
            ("s", "t", "updated_at", D(2024, 1, 1), D(2023, 12, 2), 4, 2, D(2024, 1, 3), 48.0, True),
            ("s", "v", "updated_at", D(2024, 3, 1), None, 1, 0, D(2024, 3, 1), 0.0, False),
            ("s", "w", "updated_at", D(2024, 1, 1), None, 0, 0, None, None, False),
        ]
    )


LAG_STAGED = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
    ]
)


def _lag_rows():
    # Made-up staged rows of two tables: a hot month with many on-time rows, late rows from earlier
    # months, a row exactly at its file's watermark, rows without a cursor, and a file whose name
    # carries no watermark.
    f1 = "gs://bkt/fin/ledger/ledger-INC-2024-02-01 00:00:00-000000000000.parquet"
    f2 = "gs://bkt/fin/ledger/ledger-INC-2024-02-15 00:00:00-000000000001.parquet"
    f3 = "gs://bkt/crm/acct/acct-INC-2024-03-01 00:00:00-000000000000.parquet"
    f4 = "gs://bkt/crm/acct/acct-full.parquet"
    rows = [(i, D(2024, 2, 3, i % 24), 1, f1) for i in range(40)]
    rows += [
        (100, D(2024, 1, 31, 12), 1, f1),
        (101, D(2024, 2, 1), 1, f1),
        (102, D(2024, 2, 10), 2, f2),
        (103, D(2024, 1, 20), 2, f2),
        (104, None, 2, f2),
        (104, None, 2, f2),
        (200, D(2024, 2, 29, 18), 1, f3),
        (201, D(2024, 3, 2), 1, f3),
        (202, D(2024, 1, 5), 9, f4),
    ]
    return rows


def _brute_force_lag(rows):
    groups = defaultdict(list)
    for _, cur, batch, name in rows:
        schema, table, base = name.split("/")[-3:]
        wm = None
        if "-INC-" in base:
            wm = D.strptime(base.split("-INC-")[1][:19], "%Y-%m-%d %H:%M:%S")
        month = None if cur is None else dt.date(cur.year, cur.month, 1)
        groups[(schema, table, month)].append((cur, batch, wm))
    out = []
    for (schema, table, month), members in groups.items():
        late = [(wm - cur).total_seconds() / 3600 for cur, _, wm in members if cur and wm and cur < wm]
        ties = sum(1 for cur, _, wm in members if cur and wm and cur == wm)
        n = len(members)
        out.append(
            (
                schema, table, month, n, len({b for _, b, _ in members}), len(late), ties,
                sum(late) / len(late) if late else None, max(late) if late else None, (len(late) + ties) / n,
            )
        )
    return out


def test_lag_by_month_matches_brute_force(spark):
    rows = _lag_rows()
    got = lag_by_month(spark.createDataFrame(rows, LAG_STAGED), "updated_at").collect()
    assert rows_of(got) == rows_of(_brute_force_lag(rows))
    by_month = {(r["table_name"], r["month"]): r for r in got}
    assert by_month[("ledger", dt.date(2024, 1, 1))]["late_rows"] == 2
    assert by_month[("ledger", dt.date(2024, 2, 1))]["tie_rows"] == 1
    assert by_month[("ledger", None)]["staged_rows"] == 2
    assert by_month[("acct", dt.date(2024, 1, 1))]["late_rows"] == 0

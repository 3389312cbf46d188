"""Deletions carried over to the target, against a plain row-by-row version."""

from __future__ import annotations

from collections import Counter, defaultdict

from tablesync.plans.catchup import control_state, control_store, current_rows
from tablesync.plans.deletions import remove_deleted
from tablesync.sources.tables import load_table


def deleted(control, usage, exports, copies):
    columns = {(r["table_schema"], r["table_name"]): r["table_columns"].split(",") for r in control}
    keys, exported = defaultdict(set), defaultdict(set)
    for r in usage:
        name = (r["table_schema"], r["table_name"])
        if r["constraint_type"] == "PRIMARY KEY" and r["column_name"] in columns.get(name, ()):
            keys[name].add(r["column_name"])

    def key_of(name, cells):
        values = {c: v for c, v in reversed(cells)}
        return tuple(None if values.get(k) in ("NULL", "null") else values.get(k) for k in sorted(keys[name]))

    for *name, cells in exports:
        exported[tuple(name)].add(key_of(tuple(name), cells))
    return Counter(
        (*name, tuple(cells)) for *name, cells in copies
        if keys[tuple(name)] and exported[tuple(name)]
        and None not in key_of(tuple(name), cells) and key_of(tuple(name), cells) not in exported[tuple(name)]
    )


def plain(rows):
    return [(r["table_schema"], r["table_name"], [tuple(c) for c in r["cells"]]) for r in rows.collect()]


def test_given_tables_and_a_second_run(spark, sf001):
    names = ("sync_state", "key_usage", "table_exports", "table_copies")
    control, usage, exports, copies = (load_table(spark, sf001, n) for n in names)
    expected = deleted(control.collect(), usage.collect(), plain(exports), plain(copies))
    assert expected
    store = control_store(spark, sf001, "deletions-test")
    removed = remove_deleted(spark, store, usage, exports, copies)
    assert Counter((s, t, tuple(c)) for s, t, c in plain(removed)) == expected
    rest = Counter((s, t, tuple(c)) for s, t, c in plain(current_rows(spark, control_state(spark, store), copies)))
    assert rest == Counter((s, t, tuple(c)) for s, t, c in plain(copies)) - expected
    assert remove_deleted(spark, store, usage, exports, copies).isEmpty()

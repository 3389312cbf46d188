"""New source columns added to the target copies, against a plain row-by-row version."""

from __future__ import annotations

from collections import Counter, defaultdict

from tablesync.plans.catchup import control_state, control_store, current_rows
from tablesync.plans.newcolumns import add_columns
from tablesync.sources.tables import load_table


def value(cells, name):
    found = next((v for c, v in cells if c == name), None)
    return None if found in ("NULL", "null") else found


def widened(control, usage, exports, copies):
    copied = {(r["table_schema"], r["table_name"]): r for r in control if r["copy_done"] == "Y"}
    columns = {name: r["table_columns"].split(",") for name, r in copied.items()}
    keys, added, exported = defaultdict(set), defaultdict(set), defaultdict(list)
    for r in usage:
        name = (r["table_schema"], r["table_name"])
        if r["constraint_type"] == "PRIMARY KEY" and r["column_name"] in columns.get(name, ()):
            keys[name].add(r["column_name"])
    for *name, cells in exports:
        name = tuple(name)
        if name in copied:
            added[name] |= {c for c, _ in cells} - set(columns[name])
            exported[name, tuple(value(cells, k) for k in sorted(keys[name]))].append(cells)
    out = Counter()
    for *name, cells in copies:
        name = tuple(name)
        if not added[name]:
            continue
        key = tuple(value(cells, k) for k in sorted(keys[name]))
        same = exported[name, key] if key and None not in key else []
        new = []
        for column in sorted(added[name]):
            found = [(value(c, copied[name]["ts_column"]), value(c, column)) for c in same]
            new.append((column, max(found, key=lambda f: [(v is not None, v or "") for v in f])[1] if found else None))
        out[(*name, tuple(cells + new))] += 1
    return out


def plain(rows):
    return [(r["table_schema"], r["table_name"], [tuple(c) for c in r["cells"]]) for r in rows.collect()]


def counted(rows):
    return Counter((s, t, tuple(c)) for s, t, c in plain(rows))


def test_given_tables_and_a_second_run(spark, sf001):
    names = ("sync_state", "key_usage", "table_exports", "table_copies")
    control, usage, exports, copies = (load_table(spark, sf001, n) for n in names)
    expected = widened(control.collect(), usage.collect(), plain(exports), plain(copies))
    assert expected
    store = control_store(spark, sf001, "columns-test")
    assert counted(add_columns(spark, store, usage, exports, copies)) == expected

    state = control_state(spark, store)
    changed = {(s, t) for s, t, _ in expected}
    untouched = Counter({r: n for r, n in counted(copies).items() if r[:2] not in changed})
    assert counted(current_rows(spark, state, copies)) == expected + untouched
    listed = {(r["table_schema"], r["table_name"]): r["table_columns"].split(",") for r in state.collect()}
    assert all({c for c, _ in cells} <= set(listed[s, t]) for s, t, cells in expected)
    assert add_columns(spark, store, usage, exports, copies).isEmpty()

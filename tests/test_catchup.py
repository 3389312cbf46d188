"""Catching up all tables at once, against a plain row-by-row version, and after interruptions."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter
from pathlib import Path

import pytest

from tablesync.plans import catchup
from tablesync.sources.store import SyncStore, state_from_control
from tablesync.sources.tables import load_table

ROWS = "table_schema string, table_name string, cells array<struct<name:string,value:string>>"
CONTROL = (
    "table_catalog string, table_schema string, table_name string, table_columns string, export_type string, "
    "copy_done string, last_export_date timestamp, ts_column string, key_column string, incremental string"
)
UNSET = (None, "", "N")


def project(cells, columns, tokens=True):
    held = {}
    for name, value in cells:
        held.setdefault(name, value)
    return tuple((c, None if tokens and held.get(c) in ("NULL", "null") else held.get(c)) for c in columns.split(","))


def readable(value):
    try:
        return dt.datetime.strptime(value or "", "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return None


def caught_up(control, exports, copies):
    """All target rows, table by table and row by row."""
    out = []
    for t in {(r["table_schema"], r["table_name"]): r for r in control}.values():
        name = (t["table_schema"], t["table_name"])
        given = [project(c, t["table_columns"]) for s, n, c in exports if (s, n) == name]
        held = [tuple(map(tuple, c)) for s, n, c in copies if (s, n) == name]
        key, cursor = t["key_column"], t["ts_column"]
        if t["copy_done"] == "N":
            held = given or held
        elif t["incremental"].lower() == "true" and key not in UNSET and cursor not in UNSET:
            newest = {}
            for row in given:
                time, own = readable(dict(row).get(cursor)), dict(row).get(key)
                if time and time > t["last_export_date"]:
                    if own is None:
                        held = [*held, row]
                    elif own not in newest or newest[own][0] < time:
                        newest[own] = (time, row)
            present = {dict(row).get(key) for row in held}
            held = [newest.get(dict(row).get(key), (None, row))[1] if dict(row).get(key) is not None else row for row in held]
            held += [row for own, (_, row) in newest.items() if own not in present]
        out += [(*name, row) for row in held]
    return out


def differences(control, exports, target):
    out = []
    for t in {(r["table_schema"], r["table_name"]): r for r in control}.values():
        name, columns = (t["table_schema"], t["table_name"]), t["table_columns"]
        source = Counter(project(c, columns) for s, n, c in exports if (s, n) == name)
        held = Counter(project(c, columns, False) for s, n, c in target if (s, n) == name)
        key = None if t["key_column"] in UNSET else t["key_column"]
        for side, own, other in (("source", source, held), ("target", held, source)):
            others = {dict(row).get(key) for row in other} - {None}
            for row, more in (own - other).items():
                value = dict(row).get(key)
                out.append((*name, side, more, value, value in others, row))
    return out


def plain(rows):
    return [(r["table_schema"], r["table_name"], [tuple(c) for c in r["cells"]]) for r in rows.collect()]


def counted(rows):
    return Counter((*r[:-1], tuple(tuple(c) for c in r[-1])) for r in rows)


def test_given_tables(spark, sf001):
    control, exports, copies = (load_table(spark, sf001, n) for n in ("sync_state", "table_exports", "table_copies"))
    control, exports, copies = control.collect(), plain(exports), plain(copies)
    expected = caught_up(control, exports, copies)
    assert counted(catchup.catch_up_target(spark, sf001).collect()) == counted(expected)
    assert counted(catchup.verify_caught_up_tables(spark, sf001).collect()) == counted(differences(control, exports, expected))


def cells(**values):
    return list(values.items())


@pytest.fixture()
def small():
    """Made-up tables: a new one, a synced one, one that is never synced, one without exports."""
    day = dt.datetime(2024, 1, 10)
    control = [
        ("c", "s", "fresh", "id,at", "parquet", "N", dt.datetime(1970, 1, 1), "at", "id", "true"),
        ("c", "s", "2023", "id,at,note", "parquet", "Y", day, "at", "id", "TRUE"),
        ("c", "s", "2023", "id,at,note", "parquet", "Y", day, "at", "id", "TRUE"),
        ("c", "s", "fixed", "id,at", "parquet", "Y", day, "at", "N", "true"),
        ("c", "s", "silent", "id", "parquet", "N", day, None, "", "false"),
    ]
    late, later = "2024-01-11 00:00:00.000000", "2024-01-12 00:00:00.000000"
    exports = [
        ("s", "fresh", cells(id="1", at="NULL")), ("s", "fresh", cells(id="1", at="NULL")), ("s", "fresh", cells(at=later)),
        ("s", "2023", cells(at=late, id="1", added="x")), ("s", "2023", cells(at=later, id="1", note="new")),
        ("s", "2023", cells(at=later, id="null", note="no key")), ("s", "2023", cells(at="2024-01-10 00:00:00.000000", id="2")),
        ("s", "2023", cells(at="soon", id="3")), ("s", "2023", cells(at=late, id="4", note="")), ("s", "2023", cells(id="5")),
        ("s", "fixed", cells(id="9", at=later)), ("s", "unknown", cells(id="9")),
    ]
    copies = [
        ("s", "2023", cells(id="1", at="a", note="NULL")), ("s", "2023", cells(id="1", at="b", note="old")),
        ("s", "2023", cells(id=None, at="c", note="old")), ("s", "fixed", cells(id="9", at="d")), ("s", "silent", cells(id="7")),
    ]
    return control, exports, copies


def frames(spark, small):
    control, exports, copies = small
    return spark.createDataFrame(control, CONTROL), spark.createDataFrame(exports, ROWS), spark.createDataFrame(copies, ROWS)


def test_interruption_and_rerun(spark, scratch_dir, small):
    control, exports, copies = frames(spark, small)
    expected = caught_up(control.collect(), *small[1:])
    store = SyncStore(f"{scratch_dir}/store")
    store.write_state(state_from_control(control), 0)
    calls = itertools.count()

    def clock():
        if next(calls):
            raise RuntimeError("stopped in the second wave")
        return dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)

    with pytest.raises(RuntimeError):
        catchup.catch_up(spark, store, exports, copies, rows_per_wave=1, clock=clock)
    first = {(r["table_name"], r["load_type"]) for r in store.history(spark).collect()}
    assert first == {("fresh", "INITIAL")}
    assert counted(catchup.catch_up(spark, store, exports, copies).collect()) == counted(expected)
    history = store.history(spark).select("table_name", "load_type", "rows_inserted", "rows_updated", "batch_id")
    assert sorted(map(tuple, history.collect())) == [("2023", "INCREMENTAL", 2, 2, 1), ("fresh", "INITIAL", 3, 0, 1)]
    state = {r["table_name"]: r for r in store.state(spark).collect()}
    assert state["2023"]["last_export_date"] == state["fresh"]["last_export_date"] == dt.datetime(2024, 1, 12)
    assert state["fresh"]["copy_done"] and not state["silent"]["copy_done"]

    again = catchup.catch_up(spark, store, exports, copies)
    assert counted(again.collect()) == counted(expected) and store.history(spark).count() == 2
    left = catchup.content_differences(catchup.control_state(spark, store), exports, again)
    assert counted(left.collect()) == counted(differences(control.collect(), small[1], expected))
    surplus = Counter()
    for r in left.collect():
        surplus[r["table_name"]] += r["surplus"] * (1 if r["side"] == "source" else -1)
    for table in ("fresh", "2023", "fixed", "silent"):
        assert surplus[table] == sum(t == table for _, t, _ in small[1]) - sum(t == table for _, t, _ in expected)


def test_empty_tables(spark, scratch_dir, small):
    control, exports, copies = frames(spark, small)
    store = SyncStore(f"{scratch_dir}/store")
    store.write_state(state_from_control(control), 0)
    assert catchup.catch_up(spark, store, exports.limit(0), copies).count() == len(small[2])
    assert catchup.catch_up(spark, store, exports.limit(0), copies.limit(0)).count() == 0


def test_files_do_not_grow_with_the_number_of_tables(spark, scratch_dir):
    names = [f"t{i}" for i in range(60)]
    day, late = dt.datetime(2024, 1, 10), "2024-01-11 00:00:00.000000"
    control = [("c", "s", n, "id,at", "parquet", "NY"[i % 2], day, "at", "id", "true") for i, n in enumerate(names)]
    made_up = control, [("s", n, cells(id="1", at=late)) for n in names], [("s", n, cells(id="2", at="a")) for n in names[1::2]]
    control, exports, copies = frames(spark, made_up)
    store = SyncStore(f"{scratch_dir}/store")
    store.write_state(state_from_control(control), 0)
    assert counted(catchup.catch_up(spark, store, exports, copies).collect()) == counted(caught_up(control.collect(), *made_up[1:]))
    for folder in ("stage", "target", "history"):
        assert 0 < len(list(Path(store.root, folder).rglob("*.parquet"))) < len(names) / 2
    assert store.history(spark).count() == len(names)


def test_history_of_an_interrupted_wave_is_replaced(spark, scratch_dir, small, monkeypatch):
    control, exports, copies = frames(spark, small)
    store = SyncStore(f"{scratch_dir}/store")
    store.write_state(state_from_control(control), 0)

    def stop(*_):
        raise RuntimeError("stopped before the state")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(SyncStore, "write_state", stop)
        catchup.catch_up(spark, store, exports, copies)
    assert store.history(spark).count() == 2
    # Another job's state, and smaller waves than before.
    store.write_state(store.state(spark).where("table_name = 'fixed'"), 7)
    catchup.catch_up(spark, store, exports, copies, rows_per_wave=1)
    assert sorted(r["table_name"] for r in store.history(spark).collect()) == ["2023", "fresh"]

"""Comparison of Spark results with expected rows, ignoring order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows_of(values) -> list:
    return sorted((norm(r) for r in values), key=repr)


def same_rows(df, expected) -> bool:
    return rows_of(df.collect()) == rows_of(expected)

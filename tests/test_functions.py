"""Column helpers: type mapping, DDL, logged times, SQL rewriting and variants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablesync.functions.sqltext import rewrite_table_refs, view_references
from tablesync.functions.timestamps import normalize_timestamp
from tablesync.functions.variant import nested_to_variant

TYPES = [
    ("STRING", "string"),
    ("INT64", "bigint"),
    ("FLOAT64", "double"),
    ("BOOL", "boolean"),
    ("DATE", "date"),
    ("DATETIME", "timestamp_ntz"),
    ("TIMESTAMP", "timestamp"),
    ("BYTES", "binary"),
    ("TIME", "string"),
    ("JSON", "string"),
    ("INTERVAL", "string"),
    ("GEOGRAPHY", "string"),
    ("NUMERIC(18, 2)", "decimal(18,2)"),
    ("BIGNUMERIC(38, 9)", "decimal(38,9)"),
    ("BIGNUMERIC(76, 38)", "string"),
    ("NUMERIC(40, 2)", "string"),
    ("ARRAY<STRING>", "array<string>"),
    ("ARRAY<INT64>", "array<bigint>"),
    ("STRUCT<city STRING, zip INT64>", "struct<city:string,zip:bigint>"),
    (
        "STRUCT<line1 STRING, line2 STRING, city STRING, zip INT64, geo STRUCT<lat FLOAT64, lon FLOAT64>>",
        "struct<line1:string,line2:string,city:string,zip:bigint,geo:struct<lat:double,lon:double>>",
    ),
    (
        "ARRAY<STRUCT<sku STRING, qty INT64, price NUMERIC(18, 2)>>",
        "array<struct<sku:string,qty:bigint,price:decimal(18,2)>>",
    ),
    ("STRUCT<DATE DATE, TIME TIMESTAMP>", "struct<DATE:date,TIME:timestamp>"),
    ("bigint", "bigint"),
    ("array<struct<a:string>>", "array<struct<a:string>>"),
]


TIMES = [
    ("2024-06-15 01:00:25.866 -0700", dt.datetime(2024, 6, 15, 8, 0, 25, 866000)),
    ("2024-08-16T03:15:51.755170Z", dt.datetime(2024, 8, 16, 3, 15, 51, 755170)),
    ("2024-07-19 17:36:48", dt.datetime(2024, 7, 19, 17, 36, 48)),
    ("2024-01-01 10:00:00 +0530", dt.datetime(2024, 1, 1, 4, 30)),
    ("2024-01-01 10:00:00 -0700", dt.datetime(2024, 1, 1, 17, 0)),
    ("2024-01-01 10:00:00.1234567", dt.datetime(2024, 1, 1, 10, 0, 0, 123456)),
    ("x", None),
    ("2024-13-01 10:00:00", None),
    ("2024-01-01", None),
    (None, None),
]


def test_normalize_timestamp(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = [r["u"] for r in df.select(normalize_timestamp("t").alias("u")).collect()]
    assert got == [e for _, e in TIMES]


REWRITES = [
    ("select * from db.s.t join s.u on 1=1", "select * from {{source('s','t')}} join {{source('s','u')}} on 1=1"),
    ("select * From t", "select * From {{ref('t')}}"),
    ("select * from `proj-1.s.t` x", "select * from {{source('s','t')}} x"),
    ("SELECT * FROM (SELECT 1 FROM a)", "SELECT * FROM (SELECT 1 FROM {{ref('a')}})"),
    (
        "with newest as (select item, max(price) over (partition by shop)from offers) select item from newest where item > 3",
        "with newest as (select item, max(price) over (partition by shop)from {{ref('offers')}}) select item from newest where item > 3",
    ),
    ("with a as (select 1), b as (select * from a) select * from b join c", "with a as (select 1), b as (select * from a) select * from b join {{ref('c')}}"),
    ("select valid_from from t", "select valid_from from {{ref('t')}}"),
    ("select 1 from a.b.c.d", "select 1 from a.b.c.d"),
    ("select * from x; with x as (select 1) select * from x", "select * from {{ref('x')}}; with x as (select 1) select * from x"),
]


def test_rewrite_table_refs(spark):
    df = spark.createDataFrame([(s,) for s, _ in REWRITES], "sql string")
    got = [r["r"] for r in df.select(rewrite_table_refs("sql").alias("r")).collect()]
    assert got == [e for _, e in REWRITES]


def test_view_references(spark):
    views = spark.createDataFrame(
        [("c", "s", "v", "VIEW", "CREATE VIEW v AS SELECT * FROM a.b JOIN b2 ON 1=1 JOIN a.b ON 2=2")],
        "table_catalog string, table_schema string, table_name string, table_type string, ddl string",
    )
    got = sorted(tuple(r) for r in view_references(views).collect())
    assert got == [("s", "v", "ref", None, "b2"), ("s", "v", "source", "a", "b")]


def test_nested_to_variant_round_trip(spark):
    df = spark.createDataFrame(
        [(1, ["x", "y"], ("n", None, 7)), (2, None, None)],
        "id bigint, tags array<string>, cp struct<name:string,country:string,zip:bigint>",
    )
    v = nested_to_variant(df)
    assert [f.dataType.simpleString() for f in v.schema.fields] == ["bigint", "variant", "variant"]
    got = v.select(
        "id",
        F.variant_get("tags", "$[1]", "string").alias("t1"),
        F.variant_get("cp", "$.zip", "bigint").alias("zip"),
        F.to_json("cp").alias("j"),
        F.col("tags").isNull().alias("tn"),
    ).orderBy("id").collect()
    assert got[0]["t1"] == "y" and got[0]["zip"] == 7 and '"country":null' in got[0]["j"]
    assert got[1]["tn"] is True


@pytest.mark.parametrize("text", ["2024-01-01 00:00:00"])
def test_timestamp_text_keeps_microseconds(text):
    from tablesync.operators.state import timestamp_text

    assert timestamp_text(dt.datetime(2024, 1, 1, 0, 0, 0, 5)) == "2024-01-01 00:00:00.000005"
    assert timestamp_text(text) == text

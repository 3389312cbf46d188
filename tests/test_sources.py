"""The Parquet stage, target writes and live catalog listings, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from tablesync.sources import stage
from tablesync.sources.catalog import spark_column_inventory, spark_table_inventory
from tablesync.sources.target import create_tables, save_snapshot, write_clustered

ROWS = "id bigint, v string, ts timestamp, d date"


def frame(spark):
    return spark.createDataFrame(
        [
            (1, "a", dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc), dt.date(2024, 1, 5)),
            (2, "b", dt.datetime(2024, 1, 11, tzinfo=dt.timezone.utc), None),
            (2, "b", dt.datetime(2024, 1, 11, tzinfo=dt.timezone.utc), None),
            (3, None, None, dt.date(2024, 1, 6)),
        ],
        ROWS,
    )



def test_batches_with_other_columns_and_wider_types(spark, scratch_dir):
    frames = [
        spark.sql("SELECT 1 AS id, CAST(1.5 AS decimal(5, 1)) AS price"),
        spark.sql("SELECT 2147483648 AS ID, CAST(2.25 AS decimal(5, 2)) AS price, 'x' AS note"),
    ]
    for order in ((0, 1), (1, 0)):
        paths = []
        for i in order:
            paths.append(f"{scratch_dir}/batch-{order[0]}-{i}")
            frames[i].write.parquet(paths[-1])
        got = stage.scan_batches(spark, paths).select("id", "price", "note").collect()
        assert sorted(map(str, got)) == sorted([
            "Row(id=1, price=Decimal('1.50'), note=None)", "Row(id=2147483648, price=Decimal('2.25'), note='x')",
        ])
    spark.sql("SELECT 'three' AS id").write.parquet(f"{scratch_dir}/text")
    with pytest.raises(ValueError, match="(?i)column id"):
        stage.scan_batches(spark, [*paths, f"{scratch_dir}/text"])


def test_export_and_scan_stage(spark, scratch_dir):
    df = frame(spark)
    full = stage.export_full(df, scratch_dir, "s", "t", 1)
    stage.export_full(df, scratch_dir, "s", "t", 1)
    assert rows_of(spark.read.parquet(full).collect()) == rows_of(df.collect())
    path, metrics = stage.export_incremental(df, "ts", dt.datetime(2024, 1, 10), scratch_dir, "s", "t")
    assert metrics["rows"] == 2 and metrics["max_cursor"] == dt.datetime(2024, 1, 11)
    assert path.endswith("t-INC-2024-01-10T00-00-00.000000")
    none, m = stage.export_incremental(df, "ts", dt.datetime(2024, 2, 1), scratch_dir, "s", "t")
    assert none is None and m["rows"] == 0
    inc = stage.scan_stage(spark, scratch_dir, "s", "t", "t-INC-*", df.schema)
    assert inc.count() == 2
    assert stage.scan_stage(spark, scratch_dir, "s", "t", "*", df.schema).count() == 6
    files = stage.stage_files(spark, scratch_dir, "s", "t", r".*t-INC-2024-01-10.*")
    assert files.count() >= 1 and files.where(~F.col("file_name").contains("-INC-")).count() == 0
    assert stage.stage_files(spark, scratch_dir, "s", "t", r".*t-INC-2030.*").count() == 0


def test_write_clustered_keeps_rows_and_groups_dates(spark, scratch_dir):
    df = frame(spark)
    path = f"{scratch_dir}/clustered"
    back = write_clustered(df, path, "d")
    assert back.columns == df.columns
    assert rows_of(back.collect()) == rows_of(df.collect())
    dirs = sorted(os.listdir(path))
    assert "_layout_date=__HIVE_DEFAULT_PARTITION__" in dirs and "_layout_date=2024-01-05" in dirs


def test_write_clustered_bounds_file_count(spark, scratch_dir):
    rows = spark.range(0, 4000, numPartitions=16).select(
        F.col("id"),
        F.expr("timestamp_seconds(1704067200 + (id % 10) * 86400 + id)").alias("ts"),
    )
    path = f"{scratch_dir}/clustered_many"
    back = write_clustered(rows, path, "ts")
    assert back.count() == 4000
    files = glob.glob(f"{path}/*/*.parquet")
    dates = glob.glob(f"{path}/_layout_date=*")
    assert len(dates) == 10
    # Each task writes a contiguous run of dates: at most one file per task plus one per date.
    assert len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions")) + len(dates)


def test_save_snapshot_overwrites(spark, scratch_dir):
    df = frame(spark)
    path = f"{scratch_dir}/snap"
    save_snapshot(df, path)
    assert save_snapshot(df, path).count() == 4


def test_live_catalog_listings_and_create(spark, scratch_dir):
    db = "tablesync_probe_db"
    ddl = [(db, "t1", f"CREATE TABLE IF NOT EXISTS `{db}`.`t1` (`id` bigint, `from` string) USING parquet")]
    assert create_tables(spark, ddl, scratch_dir) == [f"{db}.t1"]
    assert create_tables(spark, ddl, scratch_dir) == []
    spark.sql(f"INSERT INTO `{db}`.`t1` VALUES (1, 'x'), (2, 'y')")
    inv = spark_table_inventory(spark, [db]).collect()
    assert [(r["table_name"], r["table_type"], r["total_rows"]) for r in inv] == [("t1", "BASE TABLE", 2)]
    cols = spark_column_inventory(spark, [db]).orderBy("ordinal_position").collect()
    assert [(r["column_name"], r["ordinal_position"], r["data_type"]) for r in cols] == [("id", 1, "bigint"), ("from", 2, "string")]


def test_layout_by_load_time_when_the_source_has_none(spark, scratch_dir):
    loaded = dt.datetime(2024, 6, 2, 8, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(1,), (2,)], "id bigint")
    back = write_clustered(rows, f"{scratch_dir}/t", None, loaded_at=loaded)
    assert sorted(map(tuple, back.collect())) == [(1, loaded.replace(tzinfo=None)), (2, loaded.replace(tzinfo=None))]
    assert all("_layout_date=2024-06-02" in f for f in back.inputFiles())


def test_many_tables_are_created_at_the_same_time(spark, scratch_dir):
    db = "tablesync_many_db"
    names = [f"t{i}" for i in range(20)] + ["T3"]
    ddl = [(db, name, f"CREATE TABLE `{db}`.`{name}` (`c_{name}` bigint) USING parquet") for name in names]
    assert create_tables(spark, ddl, scratch_dir, parallelism=4) == [f"{db}.{name}" for name in names[:-1]]
    assert spark.table(f"{db}.t3").columns == ["c_t3"]

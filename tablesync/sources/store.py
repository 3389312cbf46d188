"""Where a migration keeps its own records: stage, target versions, load history and sync state.

Everything lives under one root folder:

* ``stage/``   - staged batches (see ``tablesync.sources.stage``);
* ``target/<schema>/<table>/v<n>-<id>/`` - target table versions, a folder for each load or sync;
* ``history/`` - the load history, partitioned by ``batch_key``;
* ``state/``   - the sync state, one folder per write, each row carrying its table's ``state_version``.

History and state are append-only. A history write replaces only its own ``batch_key`` partition
(dynamic partition overwrite, staged per job), so a retried step leaves exactly one copy. A state write
goes to a new folder; a table's current state is its row of the highest version, and a retried write
only repeats identical rows. Writes go in the order stage, target, history, state: the state row names
the current target version and is written last, so a job that stops half-way leaves the previous result
readable.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators.names import TID

STATE_SCHEMA = T.StructType(
    [
        T.StructField("table_catalog", T.StringType()),
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("table_columns", T.StringType()),
        T.StructField("export_type", T.StringType()),
        T.StructField("copy_done", T.BooleanType()),
        T.StructField("last_export_date", T.TimestampNTZType()),
        T.StructField("ts_column", T.StringType()),
        T.StructField("key_columns", T.ArrayType(T.StringType())),
        T.StructField("incremental", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
        # The folder of the last write, and all folders that make up the table, if it is in buckets.
        T.StructField("target_path", T.StringType()),
        T.StructField("target_parts", T.ArrayType(T.StringType())),
        # The last micro-batch that each stream has merged into the table.
        T.StructField(
            "streams",
            T.ArrayType(T.StructType([T.StructField("stream", T.StringType()), T.StructField("epoch", T.LongType())])),
        ),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("table_catalog", T.StringType()),
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("load_type", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("rows_total", T.LongType()),
        T.StructField("rows_updated", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("errors_seen", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

STATE_LOG_SCHEMA = T.StructType(STATE_SCHEMA.fields + [T.StructField("state_version", T.LongType())])
HISTORY_LOG_SCHEMA = T.StructType(HISTORY_SCHEMA.fields + [T.StructField("batch_key", T.StringType())])


def state_from_control(sync_state: DataFrame) -> DataFrame:
    """The typed state from a control table that stores flags and keys as text.

    'Y' marks a copied table, 'true' in any case an incremental one; a cursor of '', 'N' or NULL means
    none, and a key column of '' none. Repeated rows count once.
    """
    ts = F.col("ts_column")
    key = F.col("key_column")
    return sync_state.distinct().select(
        *TID,
        "table_columns",
        "export_type",
        (F.col("copy_done") == "Y").alias("copy_done"),
        F.col("last_export_date").cast(T.TimestampNTZType()).alias("last_export_date"),
        F.when(~(ts.isNull() | (F.trim(ts) == "") | (ts == "N")), ts).alias("ts_column"),
        F.when(key.isNotNull() & (F.trim(key) != ""), F.split(key, r"\s*,\s*")).alias("key_columns"),
        (F.lower(F.col("incremental")) == "true").alias("incremental"),
        F.lit(0).cast("bigint").alias("batch_id"),
        F.lit(None).cast("string").alias("target_path"),
        F.lit(None).cast("array<string>").alias("target_parts"),
        F.lit(None).cast(STATE_SCHEMA["streams"].dataType).alias("streams"),
    )


def content_key(label: str, rows: DataFrame) -> str:
    """A history key for a whole log: the same for the same rows in any order, another for other rows."""
    digest = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    total, count = rows.agg(digest, F.count(F.lit(1))).first()
    return f"{label}-{count}-{total or 0}"


@dataclass(frozen=True)
class SyncStore:
    """Paths of one migration's records under ``root``."""

    root: str

    @property
    def stage(self) -> str:
        return f"{self.root}/stage"

    @property
    def history_path(self) -> str:
        return f"{self.root}/history"

    @property
    def state_path(self) -> str:
        return f"{self.root}/state"

    def target_root(self, schema: str, table: str) -> str:
        return f"{self.root}/target/{schema}/{table}"

    def quarantine_path(self, schema: str, table: str) -> str:
        return f"{self.root}/quarantine/{schema}/{table}"

    def _read(self, spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
        """The records under ``path``, or None if nothing was written there yet."""
        try:
            return spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    # history -----------------------------------------------------------------------------------
    def append_history(self, rows: DataFrame, batch_key: str | Column) -> None:
        """Append history rows under ``batch_key`` (a value, or a column for several batches at once);
        writing the same key again replaces its rows."""
        key = F.lit(batch_key) if isinstance(batch_key, str) else batch_key
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in HISTORY_SCHEMA.fields], key.alias("batch_key"))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_key")
            .parquet(self.history_path)
        )

    def history(self, spark: SparkSession) -> DataFrame:
        log = self._read(spark, self.history_path, HISTORY_LOG_SCHEMA)
        return log if log is not None else spark.createDataFrame([], HISTORY_LOG_SCHEMA)

    # state -------------------------------------------------------------------------------------
    def write_state(self, rows: DataFrame, version: int | Column) -> None:
        """Record state rows with ``state_version`` set to ``version`` (a value or a column).

        Each write goes to a folder of its own, so writers of different tables never touch each
        other's files; a table's current state is its row of the highest version. Writing the same
        version again adds identical rows, which reads treat as one.
        """
        ver = F.lit(version) if isinstance(version, int) else version
        out = rows.select(
            *[F.col(f.name).cast(f.dataType) for f in STATE_SCHEMA.fields], ver.cast("bigint").alias("state_version")
        )
        out.write.mode("overwrite").parquet(f"{self.state_path}/write={uuid.uuid4().hex}")

    def _state_log(self, spark: SparkSession) -> DataFrame | None:
        return self._read(spark, self.state_path, STATE_LOG_SCHEMA)

    def state(self, spark: SparkSession) -> DataFrame:
        """The current state: each table's row of its highest version."""
        log = self._state_log(spark)
        if log is None:
            return spark.createDataFrame([], STATE_SCHEMA)
        fields = [F.col(f.name) for f in STATE_SCHEMA.fields]
        latest = log.groupBy(*TID).agg(F.max_by(F.struct(*fields), F.struct("state_version", *fields)).alias("r"))
        return latest.select("r.*")

    def table_state(self, spark: SparkSession, schema: str, table: str) -> dict | None:
        """One table's current state row, names compared without case, with its ``state_version``.

        A single control row, read on the driver by a top-1 query (no shuffle).
        """
        log = self._state_log(spark)
        if log is None:
            return None
        rows = (
            log.where((F.lower("table_schema") == schema.lower()) & (F.lower("table_name") == table.lower()))
            .orderBy(F.col("state_version").desc(), *[F.col(c) for c in TID])
            .limit(1)
            .collect()
        )
        return rows[0].asDict() if rows else None

    def next_state_version(self, spark: SparkSession) -> int:
        """A version above every recorded one, for a write that covers several tables."""
        log = self._state_log(spark)
        if log is None:
            return 0
        row = log.agg(F.max("state_version")).first()
        return 0 if row[0] is None else int(row[0]) + 1

"""Session conventions shared by every job.

All time handling assumes the session time zone is UTC, so that ``timestamp`` values (instants) and
``timestamp_ntz`` values (wall times) convert into each other without an offset.

Jobs that write (stage batches, target versions, history, state) need a folder every executor can reach.
They take it from ``spark.checkpoint.dir``, the folder the cluster names for lineage cuts. Only in local
mode, and only when that setting is absent, does a job create a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every time conversion in the library relies on it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, read from the session.

    Only a local-mode session without the setting gets a fresh folder of its own; a cluster session
    without it is an error, because a machine-local folder is not visible to the executors.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder all executors share"
        )
    root = tempfile.mkdtemp(prefix="tablesync-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tablesync/{label}-{uuid.uuid4().hex[:12]}"

"""Checks of the target's grants before a migration runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRANT_COLUMNS = ["privilege", "granted_on", "name", "grantee"]


def missing_permissions(grants: DataFrame, required: Sequence[str]) -> DataFrame:
    """``role, missing``: per grantee, the required privileges it lacks, sorted and joined by ', '.

    Only rows naming a required privilege are gathered, so each role's set is bounded by the
    required list, however many grants the role holds.
    """
    roles = grants.select(F.col("grantee").alias("role")).distinct()
    held = (
        grants.where(F.col("privilege").isin(*required))
        .groupBy(F.col("grantee").alias("role"))
        .agg(F.collect_set("privilege").alias("held"))
    )
    need = F.array(*[F.lit(p) for p in required])
    lacking = F.array_sort(F.array_except(need, F.coalesce(F.col("held"), F.array().cast("array<string>"))))
    return roles.join(held, "role", "left").select("role", F.array_join(lacking, ", ").alias("missing"))


def check_grants(spark: SparkSession, grants: DataFrame, required: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Whether each required (privilege, object type, object, grantee) grant exists exactly.

    Object types are compared with spaces replaced by '_', so 'FILE FORMAT' finds 'FILE_FORMAT'. The
    required list is a short literal table, so it is broadcast and the grants stream past it.
    """
    req = spark.createDataFrame(list(required), "privilege string, granted_on string, name string, grantee string")
    norm = F.replace(F.col("granted_on"), F.lit(" "), F.lit("_"))
    req_norm = req.select("privilege", norm.alias("granted_on"), "name", "grantee")
    found = (
        grants.select("privilege", norm.alias("granted_on"), "name", "grantee")
        .join(F.broadcast(req_norm), GRANT_COLUMNS, "left_semi")
        .distinct()
        .withColumn("granted", F.lit(True))
    )
    keyed = req.withColumn("_on", norm)
    return (
        keyed.join(
            found.withColumnRenamed("granted_on", "_on"), ["privilege", "_on", "name", "grantee"], "left"
        )
        .select(*GRANT_COLUMNS, F.coalesce(F.col("granted"), F.lit(False)).alias("granted"))
    )

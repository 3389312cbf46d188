"""Access checks on the target's grants before a migration runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.operators import access
from tablesync.session import use_utc
from tablesync.sources.tables import load_table

# Privileges the migration role needs, in the order the setup lists them.
REQUIRED_PRIVILEGES = [
    "CREATE FILE FORMAT", "CREATE SCHEMA", "CREATE STAGE", "CREATE TABLE", "OPERATE", "OWNERSHIP", "USAGE",
]

# Grants the migration's objects need: (privilege, object type, object name, grantee).
REQUIRED_GRANTS = [
    ("OWNERSHIP", "FILE FORMAT", "PQ_FMT", "MIGRATION_ROLE"),
    ("USAGE", "FILE FORMAT", "PQ_FMT", "LOADER"),
    ("USAGE", "INTEGRATION", "BUCKET_INT", "MIGRATION_ROLE"),
    ("USAGE", "STAGE", "XFER_STAGE", "MIGRATION_ROLE"),
    ("READ", "STAGE", "XFER_STAGE", "MIGRATION_ROLE"),
    ("USAGE", "WAREHOUSE", "LOAD_WH", "MIGRATION_ROLE"),
    ("CREATE SCHEMA", "DATABASE", "MIGRATED_DW", "MIGRATION_ROLE"),
    ("USAGE", "DATABASE", "MIGRATED_DW", "LOADER"),
]


def missing_permissions(spark: SparkSession, folder: str) -> DataFrame:
    """For each grantee, the required privileges it does not hold."""
    return access.missing_permissions(load_table(use_utc(spark), folder, "grants"), REQUIRED_PRIVILEGES)


MISSING_PERMISSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT grantee AS role FROM grants),
     h AS (SELECT DISTINCT grantee, privilege FROM grants),
     req(p) AS (VALUES {', '.join(f"('{p}')" for p in REQUIRED_PRIVILEGES)})
SELECT role, coalesce((SELECT string_agg(p, ', ' ORDER BY p) FROM req
                       WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.grantee = r.role AND h.privilege = req.p)), '') AS missing
FROM r
"""


def check_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each required grant exists exactly, 'FILE FORMAT' matching 'FILE_FORMAT'."""
    return access.check_grants(spark, load_table(use_utc(spark), folder, "grants"), REQUIRED_GRANTS)


CHECK_GRANTS_SQL = f"""
WITH req(privilege, granted_on, name, grantee) AS (VALUES {', '.join(str(g) for g in REQUIRED_GRANTS)})
SELECT privilege, granted_on, name, grantee,
       EXISTS (SELECT 1 FROM grants g WHERE g.privilege = req.privilege
               AND replace(g.granted_on, ' ', '_') = replace(req.granted_on, ' ', '_')
               AND g.name = req.name AND g.grantee = req.grantee) AS granted
FROM req
"""

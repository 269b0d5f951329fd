"""Jobs that audit the inventory for duplicate connections and inconsistent access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantlens.operators import audit, usage
from tenantlens.operators import principals as pr
from tenantlens.plans.common import Exports, store


def duplicate_connections(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Store and return the groups of distinct connections pointing at the same target."""
    _, table = store(audit.duplicate_connections(Exports(spark, tables_dir).connections()),
                     namespace, "duplicate_connections")
    return table


def access_mismatches(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Store and return principals with partial access or differing roles in a duplicate group."""
    ex = Exports(spark, tables_dir)
    ns, members = store(audit.group_members(ex.connections()), namespace, "duplicate_members")
    _, table = store(audit.access_mismatches(members, audit.access_to(members, ex.assignment_tuples())),
                     ns, "access_mismatches")
    return table


def near_duplicate_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections pointing at one target under different spellings of the path."""
    return audit.near_duplicate_connections(Exports(spark, tables_dir).connections())


def merge_duplicate_connections(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Choose the connection that stays of each duplicate group; write what replaces the others and the grants it still needs."""
    ex = Exports(spark, tables_dir)
    complete = "connection_id IS NOT NULL AND principal_id IS NOT NULL AND role IS NOT NULL"
    ns, grants = store(ex.assignments().where(complete).select("connection_id", *audit.GRANT).distinct(), namespace, "connection_grants")
    _, replacements = store(audit.connections_to_keep(ex.connections(), grants), ns, "connection_replacements")
    store(replacements.where("connection_id <> kept_connection_id"), ns, "retired_connections")
    _, missing = store(audit.missing_grants(replacements, grants), ns, "missing_grants")
    return missing


def connection_audit(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Write every ownership, duplicate and user-mapping issue of every connection as one table."""
    ex = Exports(spark, tables_dir)
    ns, connections = store(ex.connections(), namespace, "latest_connections")
    _, assignments = store(ex.assignments(), ns, "distinct_assignments")
    names = pr.directory_names(ex.table("directory_objects")).withColumnRenamed("id", "principal_id")
    _, members = store(audit.group_members(connections), ns, "duplicate_members")
    _, mismatches = store(audit.access_mismatches(members, audit.access_to(members, assignments)), ns, "access_mismatches")
    owners = usage.connection_owner_names(connections, assignments, names)
    _, issues = store(audit.connection_issues(connections, assignments, mismatches, owners, members=members), ns, "connection_issues")
    return issues

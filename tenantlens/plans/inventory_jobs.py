"""Jobs that read the exports and build, store and check the connection inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantlens.functions.columns import rename_columns
from tenantlens.operators import audit
from tenantlens.operators import export_quality as quality
from tenantlens.operators import inventory as inv
from tenantlens.operators import principals as pr
from tenantlens.plans.common import Exports, store
from tenantlens.schemas import CONNECTION_LISTING, EXPORT_SCHEMAS
from tenantlens.sources.catalog import create_namespace, show_version, write_snapshot, write_version
from tenantlens.sources.exports import export_path, read_raw_export, scan_connections as read_listing

# The raw headers the flat assignment export carries for its five renamed columns.
FLAT_EXPORT_HEADERS = {
    "connection_role_assignment_id": "Connection Role Assignment Id",
    "principal_id": "Principal Id",
    "principal_type": "Principal Type",
    "role": "Role",
    "connection_id": "Connection Id",
}


def scan_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw connection listing read with its declared schema; every row kept."""
    return read_listing(spark, export_path(tables_dir, "connection_listing"))


def rename_export_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat assignment export as delivered with raw headers, mapped to snake case."""
    raw = Exports(spark, tables_dir).table("assignment_rows").withColumnsRenamed(FLAT_EXPORT_HEADERS)
    return rename_columns(raw)


def scan_role_assignment_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per assignment element of the paged responses."""
    return Exports(spark, tables_dir).paged_assignments()


def union_assignment_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both assignment exports concatenated by column name, repeats kept."""
    ex = Exports(spark, tables_dir)
    return inv.union_assignment_exports(ex.flat_assignments(), ex.paged_assignments())


def attach_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listing rows left-joined to raw assignment rows, every multiplicity kept."""
    ex = Exports(spark, tables_dir)
    union = inv.union_assignment_exports(ex.flat_assignments(), ex.paged_assignments())
    listing = ex.listing().select(*[f.name for f in CONNECTION_LISTING.fields])
    return inv.attach_assignments(listing, union)


def latest_listing_per_connection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of each connection: rows with its latest listing time, once."""
    return Exports(spark, tables_dir).connections()


def build_connection_inventory(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Build the inventory and store it as table ``connections`` (an atomic full overwrite)."""
    _, table = store(Exports(spark, tables_dir).inventory_to_store(), namespace, "connections")
    return table


def inventory_from_raw_exports(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Build and store the inventory from exports that still carry the collectors' own headers ("Connection Id", ...).

    Columns may come in any order, and unknown ones are ignored. All headers are checked
    before anything is written.
    """
    listing, flat, pages = (read_raw_export(spark, export_path(tables_dir, name), EXPORT_SCHEMAS[name], "parquet")
                            for name in ("connection_listing", "assignment_rows", "assignment_pages"))
    _, table = store(inv.build_inventory(listing, flat, inv.scan_role_assignment_pages(pages)), namespace, "connections")
    return table


def overwrite_inventory_snapshot(spark: SparkSession, tables_dir: str, namespace: str | None = None,
                                 table: str = "connections") -> DataFrame:
    """Write the inventory over an existing snapshot table, then read the table back.

    The new snapshot is written beside the old one and swapped in by one catalog
    operation, so a failed or stopped write leaves the old snapshot intact.
    """
    ns = create_namespace(spark, namespace)
    return spark.table(write_snapshot(Exports(spark, tables_dir).inventory_to_store(), ns, table))


def inventory_access_changes(spark: SparkSession, tables_dir: str, namespace: str | None = None,
                             table: str = "connections") -> DataFrame:
    """Rebuild the stored inventory and report the access rows it gained or lost.

    The new inventory is written once, beside the stored one (none stored counts as
    empty). The changes between the two go to ``access_changes``; only then is the new
    inventory swapped in. A run that
    stops between the two leaves the old snapshot, and a rerun reports the same
    changes.
    """
    ns = create_namespace(spark, namespace)
    name = f"{ns}.{table}"
    inventory = Exports(spark, tables_dir).inventory_to_store()
    version = write_version(inventory, ns, table)
    newer = spark.read.schema(inventory.schema).parquet(version)
    older = spark.table(name) if spark.catalog.tableExists(name) else newer.limit(0)
    changes = write_snapshot(audit.access_changes(older, newer), ns, "access_changes")
    show_version(newer, version, ns, table)
    return spark.table(changes)


def distinct_principal_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct principal ids of the inventory, one null included when present."""
    return pr.distinct_keys(Exports(spark, tables_dir).inventory(), "principal_id")


def distinct_principals_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each principal id of the flat export with the first arrival position it appeared at."""
    rows = Exports(spark, tables_dir).flat_assignments()
    return pr.distinct_first_seen(rows, "principal_id", "fetch_seq")


def unassigned_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed connections without any role assignment."""
    ex = Exports(spark, tables_dir)
    return inv.unassigned_connections(ex.connections(), ex.assignments())


def orphan_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignment tuples whose connection is not listed."""
    ex = Exports(spark, tables_dir)
    return inv.orphan_assignments(ex.assignment_tuples(), ex.listing())


def repeated_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connection ids listed more than once, with how many of those rows differ."""
    return quality.repeated_listing_rows(Exports(spark, tables_dir).listing())


def assignment_refetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignments the flat export delivered more than once, and whether copies disagree."""
    return quality.assignment_refetches(Exports(spark, tables_dir).flat_assignments())


def late_assignment_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat-export rows fetched earlier than a row that arrived before them."""
    return quality.late_assignment_arrivals(Exports(spark, tables_dir).flat_assignments())


def assignment_export_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections whose assignments came through both collectors."""
    ex = Exports(spark, tables_dir)
    return quality.assignment_export_overlap(ex.flat_assignments(), ex.paged_assignments())


def principal_type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principal ids the assignments describe with more than one principal type."""
    return pr.principal_type_conflicts(Exports(spark, tables_dir).inventory())


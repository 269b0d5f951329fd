"""Jobs about who can use what: principals, the access report and usage counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantlens.operators import approx
from tenantlens.operators import principals as pr
from tenantlens.operators import report as rp
from tenantlens.operators import usage
from tenantlens.plans.common import Exports, store
from tenantlens.sources.catalog import create_namespace, list_tables, publish_view, write_snapshot

REPORT_VIEW = "connections_principals_view"


def _directory_names(ex: Exports) -> DataFrame:
    """Directory name by principal_id: what resolving any inventory id yields."""
    return pr.directory_names(ex.table("directory_objects")).withColumnRenamed("id", "principal_id")


def resolve_principal_names(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Store the inventory as ``connections``, then resolve its principals from the stored
    table and store them as ``principals``. No id is collected to the driver."""
    ex = Exports(spark, tables_dir)
    ns, connections = store(ex.inventory_to_store(), namespace, "connections")
    _, principals = store(pr.resolve_principal_names(connections, ex.table("directory_objects")),
                          ns, "principals")
    return principals


def publish_access_report(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Publish the access-report view over the stored inventory and a stored principals
    table, here the names kept by an earlier lookup run (the principal cache)."""
    ex = Exports(spark, tables_dir)
    ns, _ = store(ex.inventory_to_store(), namespace, "connections")
    cache = ex.table("principal_cache").select("principal_id", "principal_name")
    store(cache, ns, "principals")
    return spark.table(publish_view(spark, ns, REPORT_VIEW))


def access_report_from_exports(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """End to end: store the inventory, resolve and store fresh principal names, publish
    the access-report view and return it."""
    ex = Exports(spark, tables_dir)
    ns, connections = store(ex.inventory_to_store(), namespace, "connections")
    store(pr.resolve_principal_names(connections, ex.table("directory_objects")), ns, "principals")
    return spark.table(publish_view(spark, ns, REPORT_VIEW))


def list_workspace_tables(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Run the inventory, principals and report jobs into a namespace and list its tables."""
    ns = create_namespace(spark, namespace)
    access_report_from_exports(spark, tables_dir, ns)
    return list_tables(spark, ns)


def report_name_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per connection type: how many access-report rows carry a principal name."""
    ex = Exports(spark, tables_dir)
    return rp.report_name_coverage(rp.named_access_report(ex.inventory(), _directory_names(ex)))


def unresolved_principals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principals holding access that get no name from the directory."""
    ex = Exports(spark, tables_dir)
    return pr.unresolved_principals(ex.inventory(), ex.table("directory_objects"))


def case_variant_principal_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unresolved principal ids matching a directory id only when case is ignored."""
    ex = Exports(spark, tables_dir)
    directory = ex.table("directory_objects")
    return pr.case_variant_principal_ids(pr.unresolved_principals(ex.inventory(), directory), directory)


def directory_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory ids carrying more than one distinct display name."""
    return pr.directory_name_conflicts(Exports(spark, tables_dir).table("directory_objects"))


def stale_principal_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored principal names of an earlier run compared with fresh directory names."""
    ex = Exports(spark, tables_dir)
    fresh = pr.resolve_principal_names(ex.inventory(), ex.table("directory_objects"))
    return pr.stale_principal_cache(fresh, ex.table("principal_cache"))


def upsert_principal_names(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Refresh the stored principals table in place from fresh directory names.

    The earlier run's names (the principal cache, when nothing is stored yet) are merged
    with the directory's. The result with each name's source becomes table
    ``principal_sources``; its ids and names then replace ``principals`` in one atomic
    swap. A stopped merge leaves ``principals`` as before or as after, and running it
    again changes nothing.
    """
    ex = Exports(spark, tables_dir)
    ns = create_namespace(spark, namespace)
    name = f"{ns}.principals"
    older = spark.table(name) if spark.catalog.tableExists(name) else ex.table("principal_cache")
    fresh = pr.resolve_principal_names(ex.inventory(), ex.table("directory_objects"))
    merged = pr.merge_principal_names(fresh, older.select("principal_id", "principal_name"))
    _, sources = store(merged, ns, "principal_sources")
    write_snapshot(sources.select("principal_id", "principal_name"), ns, "principals")
    return sources


def principal_access_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per principal: connections it can use, inventory rows, and connections it owns."""
    return usage.principal_access_counts(Exports(spark, tables_dir).inventory())


def principal_access_top_k(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k principals that can use the most connections, with their directory names."""
    ex = Exports(spark, tables_dir)
    inventory = ex.inventory()
    counts = usage.principal_access_counts(inventory)
    return usage.principal_access_top_k(counts, _directory_names(ex), k)


def connection_owner_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each connection's owners by id and by resolved name."""
    ex = Exports(spark, tables_dir)
    return usage.connection_owner_names(ex.connections(), ex.assignments(), _directory_names(ex))


def connections_without_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections on which nobody holds the Owner role."""
    return usage.connections_without_owner(Exports(spark, tables_dir).inventory(marked=True))


def connections_of_principal(spark: SparkSession, tables_dir: str, principal: str | None = None) -> DataFrame:
    """Every connection one principal can use, with its roles; by default the principal
    with the most inventory rows."""
    return usage.connections_of_principal(Exports(spark, tables_dir).inventory(), principal)


def weakly_protected_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unencrypted, anonymous or untested connections, with how many principals can use them."""
    ex = Exports(spark, tables_dir)
    return usage.weakly_protected_connections(ex.connections(), ex.assignments())


def gateway_connection_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections, assignments and principals that depend on each gateway."""
    return usage.gateway_connection_load(Exports(spark, tables_dir).inventory(marked=True))


def connection_settings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections by type and security settings, with per-type and grand totals."""
    return usage.connection_settings_summary(Exports(spark, tables_dir).connections())


def access_by_type_and_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignments, connections and principals per principal type and role."""
    return usage.access_by_type_and_role(Exports(spark, tables_dir).inventory(marked=True))


def approx_distinct_principals_by_connection_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct principals per connection type (HyperLogLog++)."""
    return approx.approx_distinct_principals_by_connection_type(Exports(spark, tables_dir).inventory())


def approx_connections_per_principal_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of connections per principal."""
    counts = usage.principal_access_counts(Exports(spark, tables_dir).inventory())
    return approx.approx_quantiles(counts, "n_connections")


def approx_heavy_principals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principals holding at least 1% of all assignment rows, estimated without a full group-by."""
    return approx.approx_heavy_principals(Exports(spark, tables_dir).inventory(marked=True))


def _access(ex: Exports) -> DataFrame:
    """The distinct (connection_id, principal_id, role) of listed connections, with a principal."""
    held = ex.assignments().where("principal_id IS NOT NULL").select("connection_id", "principal_id", "role").distinct()
    return held.join(ex.listing().select("connection_id").distinct(), "connection_id", "left_semi")


def departed_principal_access(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Write the access still held by principals that left the directory, and where revoking it leaves no owner."""
    ex = Exports(spark, tables_dir)
    ns, access = store(_access(ex), namespace, "principal_access")
    departed = pr.departed_principals(access.select("principal_id").distinct(), ex.table("principal_cache"), ex.table("directory_objects"))
    _, table = store(pr.departed_principal_access(access, departed), ns, "departed_principal_access")
    return table


def group_shared_access(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Find principals with exactly the same access; write the grants that one group for each such profile would need."""
    ns, access = store(_access(Exports(spark, tables_dir)), namespace, "principal_access")
    _, profiles = store(usage.access_profiles(access), ns, "access_profiles")
    named = profiles.where("principal_id = profile_id").select("principal_id", "profile_id")
    store(access.join(named, "principal_id").select("profile_id", "connection_id", "role"), ns, "group_grants")
    return profiles

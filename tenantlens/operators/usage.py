"""Counts over the inventory: gateways, settings, roles, principals and owners.

Most groups here are skewed (a tenant-wide group, a few dominant gateways). All of
them aggregate with Spark's partial (map-side) aggregation, and distinct counts are
planned as two aggregation levels, the first keyed by the group and the counted value,
so a hot key never lands in one task before it is reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantlens.functions.columns import sorted_set
from tenantlens.operators.inventory import ASSIGNED

OWNER = "Owner"


def gateway_connection_load(inventory: DataFrame) -> DataFrame:
    """Per non-null gateway: distinct connections, assignment rows and distinct principals."""
    return (inventory.where(F.col("gateway_id").isNotNull())
            .groupBy("gateway_id")
            .agg(F.count_distinct("connection_id").alias("n_connections"),
                 F.count_if(F.col(ASSIGNED)).alias("n_assignments"),
                 F.count_distinct("principal_id").alias("n_principals")))


SETTINGS = ["connection_type", "credential_type", "connection_encryption", "privacy_level"]


def connection_settings_summary(connections: DataFrame) -> DataFrame:
    """Distinct connections by type and security settings, with per-type and grand totals.

    One aggregation over three grouping sets; ``grouping_id`` tells a rolled-up column
    from a null value.
    """
    t, c, e, p = SETTINGS
    gid = F.grouping_id(*SETTINGS)
    return (connections.groupingSets([[t, c, e, p], [t], []], *SETTINGS)
            .agg(F.count_distinct("connection_id").alias("n_connections"), gid.alias("_gid"))
            .select(F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 7, "type")
                    .otherwise("total").alias("level"),
                    *SETTINGS, "n_connections"))


def access_by_type_and_role(inventory: DataFrame) -> DataFrame:
    """Per (principal_type, role): assignment rows, distinct connections and principals."""
    return (inventory.where(F.col(ASSIGNED))
            .groupBy("principal_type", "role")
            .agg(F.count(F.lit(1)).alias("n_assignments"),
                 F.count_distinct("connection_id").alias("n_connections"),
                 F.count_distinct("principal_id").alias("n_principals")))


def principal_access_counts(inventory: DataFrame) -> DataFrame:
    """Per non-null principal: connections it can use, its rows, and connections it owns."""
    per_connection = (inventory.where(F.col("principal_id").isNotNull())
                      .groupBy("principal_id", "connection_id")
                      .agg(F.count(F.lit(1)).alias("_rows"), F.max(F.col("role") == OWNER).alias("_owns")))
    return (per_connection.groupBy("principal_id")
            .agg(F.count("connection_id").alias("n_connections"),
                 F.sum("_rows").alias("n_assignments"),
                 F.count_if(F.col("_owns") & F.col("connection_id").isNotNull()).alias("n_owned")))


def principal_access_top_k(counts: DataFrame, names: DataFrame, k: int = 100) -> DataFrame:
    """The k principals using the most connections, ties by id, with their names.

    ``orderBy().limit(k)`` keeps k rows per partition and merges them, so only k rows
    ever meet in one task; the names are looked up for those k ids alone.
    """
    top = counts.orderBy(F.desc("n_connections"), F.asc("principal_id")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n_connections"), F.asc("principal_id"))))
    # At most k ids, so this broadcast has a fixed bound whatever the data size.
    wanted = names.select("principal_id", "principal_name").join(
        F.broadcast(top.select("principal_id")), "principal_id", "left_semi")
    named = ranked.join(wanted, "principal_id", "left")
    return named.select(F.col("rank").cast("int").alias("rank"), "principal_id",
                        "principal_name", "n_connections")


def connections_of_principal(inventory: DataFrame, principal: str | None = None) -> DataFrame:
    """Every connection one principal can use, with its distinct roles there.

    Without a principal, the one with the most inventory rows (ties to the smallest id) is
    taken. It is found from ids and counts alone, as a subquery, so in both cases the
    filter reaches the scans and names and roles are gathered for that principal only.
    """
    if principal is None:
        wanted = (inventory.where(F.col("principal_id").isNotNull())
                  .groupBy("principal_id").agg(F.count(F.lit(1)).alias("_total"))
                  .orderBy(F.desc("_total"), F.asc("principal_id")).limit(1)
                  .select("principal_id").scalar())
    else:
        wanted = F.lit(principal)
    return (inventory.where(F.col("principal_id") == wanted)
            .groupBy("connection_id")
            .agg(F.min("connection_name").alias("connection_name"),
                 F.min("connection_type").alias("connection_type"),
                 sorted_set("role").alias("roles")))


def connection_owner_names(connections: DataFrame, assignments: DataFrame, names: DataFrame) -> DataFrame:
    """Each connection's owners by id and by resolved name; no owners gives empty arrays.

    ``connections`` lists the connections to report (any frame with connection_id,
    such as the inventory or its connection side), ``assignments`` holds
    (connection_id, principal_id, role) rows and ``names`` maps principal_id to
    principal_name. Owners of connections not in ``connections`` are left out.
    """
    owners = (assignments.where((F.col("role") == OWNER) & F.col("principal_id").isNotNull())
              .select("connection_id", "principal_id").distinct())
    named = owners.join(names.select("principal_id", "principal_name"), "principal_id", "left")
    per_conn = (named.groupBy("connection_id")
                .agg(sorted_set("principal_id").alias("owner_ids"),
                     sorted_set("principal_name").alias("owner_names")))
    every = connections.select("connection_id").distinct()
    empty = F.array().cast("array<string>")
    return (every.join(per_conn, "connection_id", "left")
            .select("connection_id",
                    F.coalesce("owner_ids", empty).alias("owner_ids"),
                    F.coalesce("owner_names", empty).alias("owner_names"))
            .withColumn("n_owners", F.size("owner_ids").cast("int")))


def connections_without_owner(inventory: DataFrame) -> DataFrame:
    """Connections on which nobody holds the Owner role, with their assignment rows."""
    return (inventory.groupBy("connection_id")
            .agg(F.max(F.coalesce(F.col("role") == OWNER, F.lit(False))).alias("_owned"),
                 F.count_if(F.col(ASSIGNED)).alias("n_assignments"))
            .where(~F.col("_owned"))
            .select("connection_id", "n_assignments"))


def weakly_protected_connections(connections: DataFrame, assignments: DataFrame) -> DataFrame:
    """Connections with weak protection, and how many principals can use them.

    A connection row is weak when its encryption is anything but ``Encrypted`` (an
    unknown setting included), its credentials are ``Anonymous``, or the connection
    test is skipped. ``reasons`` lists which, in that order. Counts come from the
    assignment rows: distinct principals, and distinct principals holding Owner. The
    counts are aggregated per connection before the join, keyed first by (connection,
    principal), so a heavily shared connection is reduced before it meets one task.
    """
    not_encrypted = ~F.coalesce(F.col("connection_encryption") == "Encrypted", F.lit(False))
    anonymous = F.coalesce(F.col("credential_type") == "Anonymous", F.lit(False))
    test_skipped = F.coalesce(F.col("skip_test_connection"), F.lit(False))
    reasons = F.array_compact(F.array(F.when(not_encrypted, F.lit("not_encrypted")),
                                      F.when(anonymous, F.lit("anonymous_credentials")),
                                      F.when(test_skipped, F.lit("test_skipped"))))
    weak = (connections.where(not_encrypted | anonymous | test_skipped)
            .select("connection_id", "connection_name", "connection_type", "connectivity_type",
                    reasons.alias("reasons")))
    owner = F.when(F.col("role") == OWNER, F.col("principal_id"))
    counts = (assignments.where(F.col("principal_id").isNotNull())
              .groupBy("connection_id")
              .agg(F.count_distinct("principal_id").alias("n_principals"),
                   F.count_distinct(owner).alias("n_owners")))
    return (weak.join(counts, "connection_id", "left")
            .select("connection_id", "connection_name", "connection_type", "connectivity_type", "reasons",
                    F.coalesce("n_principals", F.lit(0)).alias("n_principals"),
                    F.coalesce("n_owners", F.lit(0)).alias("n_owners")))


def access_profiles(access: DataFrame) -> DataFrame:
    """(principal_id, profile_id, n_principals, n_grants) of principals whose access equals another's.

    ``access`` has distinct (connection_id, principal_id, role) with a principal. A set of grants is
    known by its size and two 64-bit hashes that don't depend on order, so a principal with very
    many grants is never gathered. A profile is named by its smallest principal.
    """
    grant = [F.col("connection_id"), F.col("role"), F.col("role").isNull()]
    sets = access.groupBy("principal_id").agg(
        F.count(F.lit(1)).alias("n_grants"), F.bit_xor(F.xxhash64(*grant)).alias("_a"),
        F.bit_xor(F.xxhash64(F.lit("grant"), *reversed(grant))).alias("_b"))
    profile = ["n_grants", "_a", "_b"]
    shared = (sets.groupBy(*profile).agg(F.min("principal_id").alias("profile_id"), F.count(F.lit(1)).alias("n_principals"))
              .where("n_principals >= 2"))
    return sets.join(shared, profile).select("principal_id", "profile_id", "n_principals", "n_grants")

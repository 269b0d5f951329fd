"""Audits of the inventory: duplicate connections and inconsistent access across them.

Connections are duplicates when they point at the same target the same way: equal
type, path, connectivity and gateway, compared exactly with null equal to null.
Within each duplicate group a principal should have the same access everywhere; a
principal on only some of the connections, or with different roles on them, is a
finding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DUPLICATE_KEYS = ["connection_type", "connection_path", "connectivity_type", "gateway_id"]


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[k])
        cond = part if cond is None else cond & part
    return left.join(right, cond, how)


def duplicate_connections(connections: DataFrame, keys: list[str] = DUPLICATE_KEYS) -> DataFrame:
    """Groups of two or more distinct connections agreeing on ``keys``; null paths left out.

    ``connections`` is any frame of connection rows carrying the keys and
    connection_id: the inventory, or its connection side alone, which gives the same
    groups at a fraction of the size since assignments never change them.
    """
    return (connections.where(F.col("connection_path").isNotNull())
            .groupBy(*keys)
            .agg(F.count_distinct("connection_id").alias("n_connections"))
            .where(F.col("n_connections") >= 2))


def access_mismatches(connections: DataFrame, assignments: DataFrame,
                      keys: list[str] = DUPLICATE_KEYS) -> DataFrame:
    """Principals with partial access to a duplicate group, or different roles within it.

    ``connections`` gives the group of each connection (the inventory or its connection
    side); ``assignments`` gives (connection_id, principal_id, role) rows (the inventory
    or the assignment set, repeats allowed). :func:`group_members` and the assignments of
    :func:`access_to` give the same findings for less. A principal's role set on a connection is its distinct
    roles there, null counting as a value.

    The role sets are built per (connection, principal) before group keys are attached,
    so neither a hot connection nor a hot principal is gathered into one task: the
    first aggregation is keyed by both, the join to the group members is an inner join
    that adaptive execution can split, and the last aggregation is partial.
    """
    groups = duplicate_connections(connections, keys)
    members = (connections.where(F.col("connection_path").isNotNull())
               .select("connection_id", *keys).distinct())
    m = members.alias("m")
    g = groups.alias("g")
    cond = None
    for k in keys:
        part = F.col(f"m.{k}").eqNullSafe(F.col(f"g.{k}"))
        cond = part if cond is None else cond & part
    in_groups = m.join(g, cond, "inner").select(
        "m.connection_id", *[F.col(f"m.{k}").alias(k) for k in keys], "g.n_connections")

    role_sets = (assignments.where(F.col("principal_id").isNotNull())
                 .groupBy("connection_id", "principal_id")
                 .agg(F.struct(F.array_sort(F.collect_set("role")).alias("roles"),
                               F.max(F.col("role").isNull()).alias("has_null")).alias("role_set")))

    per_principal = (role_sets.join(in_groups, "connection_id", "inner")
                     .groupBy(*keys, "principal_id", "n_connections")
                     .agg(F.count(F.lit(1)).alias("n_with_access"),
                          F.min("role_set").alias("_lo"), F.max("role_set").alias("_hi")))
    finding = (F.when(F.col("n_with_access") < F.col("n_connections"), "partial_access")
               .when(F.col("_lo") != F.col("_hi"), "role_mismatch"))
    return (per_principal.withColumn("finding", finding)
            .where(F.col("finding").isNotNull())
            .select(*keys, "principal_id", "n_connections", "n_with_access", "finding"))


def canonical_path(path: str | Column) -> Column:
    """A path's spelling-insensitive form.

    Lower case; white space trimmed and inner runs collapsed; backslashes as slashes;
    trailing slashes and spaces dropped; the default port of http and https dropped.
    """
    p = F.col(path) if isinstance(path, str) else path
    p = F.lower(F.trim(F.regexp_replace(p, r"\s+", " ")))
    p = F.regexp_replace(p, r"\\", "/")
    p = F.regexp_replace(p, r"^(https://[^/:]+):443(/|$)", "$1$2")
    p = F.regexp_replace(p, r"^(http://[^/:]+):80(/|$)", "$1$2")
    return F.regexp_replace(p, r"[/ ]+$", "")


NEAR_KEYS = ["connection_type", "connectivity_type", "gateway_id", "path_key"]


def near_duplicate_connections(connections: DataFrame) -> DataFrame:
    """Connections pointing at one target under different spellings of the path.

    Connections are grouped by type, connectivity, gateway (null equal to null) and the
    canonical path. A group is reported when it holds at least two distinct
    connections under at least two distinct spellings; exact duplicates alone are
    :func:`duplicate_connections`' business. One row per spelling of such a group,
    with the connections under that spelling and in the whole group, so no group is
    ever gathered into an array.
    """
    conns = (connections.where(F.col("connection_path").isNotNull())
             .select("connection_id", "connection_type", "connectivity_type", "gateway_id",
                     "connection_path")
             .withColumn("path_key", canonical_path("connection_path")).where("path_key <> ''"))
    groups = (conns.groupBy(*NEAR_KEYS)
              .agg(F.count_distinct("connection_id").alias("group_connections"),
                   F.count_distinct("connection_path").alias("n_spellings"))
              .where((F.col("group_connections") >= 2) & (F.col("n_spellings") >= 2)))
    spellings = (conns.groupBy(*NEAR_KEYS, "connection_path")
                 .agg(F.count_distinct("connection_id").alias("n_connections")))
    return (_null_safe_join(spellings.alias("s"), groups.alias("g"), NEAR_KEYS, "inner")
            .select(*[F.col(f"s.{k}").alias(k) for k in NEAR_KEYS], "s.connection_path",
                    "s.n_connections", "g.group_connections", "g.n_spellings"))


ACCESS_KEYS = ["connection_id", "principal_id", "principal_type", "role"]


def access_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Access rows that appeared or disappeared between two inventory snapshots.

    An access row is a distinct (connection, principal id, principal type, role) of an
    inventory row with a principal. Both snapshots are tagged and grouped once on the
    four keys (nulls group together), so no join and no pairing of rows is needed;
    ``change`` is ``added`` or ``removed``.
    """
    def side(df: DataFrame, old: bool) -> DataFrame:
        return (df.where(F.col("principal_id").isNotNull()).select(*ACCESS_KEYS)
                .withColumn("_old", F.lit(old)).withColumn("_new", F.lit(not old)))

    both = (side(older, True).unionByName(side(newer, False))
            .groupBy(*ACCESS_KEYS)
            .agg(F.max("_old").alias("_old"), F.max("_new").alias("_new")))
    change = F.when(~F.col("_old"), "added").when(~F.col("_new"), "removed")
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*ACCESS_KEYS, "change"))


GRANT = ["principal_id", "principal_type", "role"]

# Most connection ids that are sent to every task, as hashes of 8 bytes.
SENT_HASHES = 4_000_000


def group_members(connections: DataFrame, keys: list[str] = DUPLICATE_KEYS) -> DataFrame:
    """(keys, connection_id) of the connections in each duplicate group."""
    members = connections.where(F.col("connection_path").isNotNull()).select(*keys, "connection_id").distinct()
    return _null_safe_join(members.alias("m"), duplicate_connections(members, keys).select(*keys).alias("g"), keys, "left_semi")


def access_to(members: DataFrame, assignments: DataFrame, sent_hashes: int = SENT_HASHES) -> DataFrame:
    """The ``assignments`` of the connections in ``members``, picked before they are shuffled.

    Up to ``sent_hashes`` ids are sent to every task as 64-bit hashes, by which a few other
    connections may stay; with more ids all assignments stay. So an exact join must follow.
    """
    if members.count() > sent_hashes:
        return assignments
    hashes = members.select(F.xxhash64("connection_id").alias("_hash")).distinct()
    return assignments.join(F.broadcast(hashes), F.xxhash64("connection_id") == F.col("_hash"), "left_semi")


def connections_to_keep(connections: DataFrame, grants: DataFrame, keys: list[str] = DUPLICATE_KEYS) -> DataFrame:
    """(keys, connection_id, kept_connection_id): which connection of its duplicate group replaces each one.

    That with the most grants stays; of equal ones, that with the smallest id.
    """
    members = group_members(connections, keys)
    counted = members.join(grants.groupBy("connection_id").agg(F.count(F.lit(1)).alias("_n")), "connection_id", "left")
    best = counted.groupBy(*keys).agg(F.min(F.struct((-F.coalesce("_n", F.lit(0))).alias("n"), "connection_id"))
                                      .getField("connection_id").alias("kept_connection_id"))
    return (_null_safe_join(members.alias("m"), best.alias("b"), keys, "inner")
            .select(*[F.col(f"m.{k}").alias(k) for k in keys], "m.connection_id", "b.kept_connection_id"))


def missing_grants(replacements: DataFrame, grants: DataFrame, keys: list[str] = DUPLICATE_KEYS) -> DataFrame:
    """The grants that a retired connection of a group has and the kept one lacks, once each.

    All grants of a group are grouped once, marked by whether the kept connection has them,
    so nulls need no join and no large group meets in one task.
    """
    has = F.max(F.col("connection_id") == F.col("kept_connection_id")).alias("_kept_has")
    return (replacements.join(grants, "connection_id").groupBy(*keys, "kept_connection_id", *GRANT).agg(has)
            .where(~F.col("_kept_has")).drop("_kept_has"))


def _mismatch_counts(members: DataFrame, mismatches: DataFrame, keys: list[str]) -> DataFrame:
    """(connection_id, issue, n_principals) for findings about the groups of each connection.

    Findings are counted per group. Only for the few connections listed with two states, and
    so in several groups, are the principals themselves brought together.
    """
    groups = members.groupBy("connection_id").agg(F.count(F.lit(1)).alias("_groups"))
    members = members.join(groups, "connection_id")
    once, several = members.where("_groups = 1"), members.where("_groups > 1")
    per_group = mismatches.groupBy(*keys, "finding").agg(F.count_distinct("principal_id").alias("n_principals"))
    one = (_null_safe_join(once.alias("m"), per_group.alias("p"), keys, "inner")
           .select("m.connection_id", F.col("p.finding").alias("issue"), "p.n_principals"))
    more = (_null_safe_join(several.alias("m"), mismatches.alias("p"), keys, "inner")
            .groupBy("m.connection_id", F.col("p.finding").alias("issue")).agg(F.count_distinct("p.principal_id").alias("n_principals")))
    return one.unionByName(more)


def connection_issues(connections: DataFrame, assignments: DataFrame, mismatches: DataFrame, owners: DataFrame,
                      keys: list[str] = DUPLICATE_KEYS, members: DataFrame | None = None) -> DataFrame:
    """(connection_id, issue, n_principals): every ownership, duplicate and access issue of each connection.

    ``mismatches`` is :func:`access_mismatches`; ``owners`` has connection_id, owner_ids and
    owner_names for every connection. ``members`` may give the stored :func:`group_members`.
    """
    members = group_members(connections, keys) if members is None else members
    assigned = assignments.where(F.col("connection_id").isNotNull()).select("connection_id").distinct().withColumn("_assigned", F.lit(True))
    ownership = (F.when(F.col("_assigned").isNull(), "unassigned").when(F.size("owner_ids") == 0, "no_owner")
                 .when(F.size("owner_names") == 0, "unnamed_owner"))
    owned = (owners.join(assigned, "connection_id", "left").withColumn("issue", ownership).where(F.col("issue").isNotNull())
             .select("connection_id", "issue", F.when(F.col("issue") == "unnamed_owner", F.size("owner_ids")).otherwise(0)
                     .cast("long").alias("n_principals")))
    duplicate = members.select("connection_id", F.lit("duplicate").alias("issue"), F.lit(0).cast("long").alias("n_principals")).distinct()
    return owned.unionByName(duplicate).unionByName(_mismatch_counts(members, mismatches, keys))

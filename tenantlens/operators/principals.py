"""Resolving principal ids to directory names, and checks on the directory and cache.

Names are resolved by one join against the directory, reduced to one name per id
first, instead of one lookup per id. Ids are compared exactly: case and white space
matter, and the empty string is an id of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.columns import sorted_set


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct values of one column, a single null included when present."""
    return df.select(key).distinct()


def distinct_first_seen(df: DataFrame, key: str, order: str) -> DataFrame:
    """Each distinct key with the smallest ``order`` value among its rows and its row count."""
    return df.groupBy(key).agg(F.min(order).alias("first_seq"), F.count(F.lit(1)).alias("n_rows"))


def directory_names(directory: DataFrame) -> DataFrame:
    """One row per directory id with a name: its smallest non-null display name."""
    return (directory.where(F.col("display_name").isNotNull())
            .groupBy("id")
            .agg(F.min("display_name").alias("principal_name")))


def inventory_principal_ids(inventory: DataFrame) -> DataFrame:
    """Distinct non-null principal ids of the inventory."""
    return inventory.select("principal_id").where(F.col("principal_id").isNotNull()).distinct()


def resolve_principal_names(inventory: DataFrame, directory: DataFrame) -> DataFrame:
    """The principals table: each distinct non-null inventory id with its directory name.

    An id the directory lacks, or knows only without a name, gets a null name.
    """
    ids = inventory_principal_ids(inventory)
    names = directory_names(directory)
    return (ids.join(names, ids.principal_id == names.id, "left")
            .select(ids.principal_id, names.principal_name))


def unresolved_principals(inventory: DataFrame, directory: DataFrame) -> DataFrame:
    """Principals holding access whose exact id has no named directory entry."""
    known = (directory.groupBy("id")
             .agg(F.max(F.col("display_name").isNotNull()).alias("named")))
    held = (inventory.where(F.col("principal_id").isNotNull())
            .groupBy("principal_id")
            .agg(F.count_distinct("connection_id").alias("n_connections")))
    joined = held.join(known, held.principal_id == known.id, "left")
    return (joined.where(F.col("named").isNull() | ~F.col("named"))
            .select("principal_id",
                    F.col("id").isNotNull().alias("in_directory"),
                    "n_connections"))


def _folded(column: str) -> Column:
    """Lower case letter by letter: two letters for which ``lower`` looks further are mapped first."""
    return F.lower(F.translate(column, "\u0130\u03a3", "i\u03c3"))


def case_variant_principal_ids(unresolved: DataFrame, directory: DataFrame) -> DataFrame:
    """Pairs of an unresolved id and a different directory id equal to it ignoring case."""
    dir_ids = (directory.groupBy("id")
               .agg(F.min("display_name").alias("directory_name"))
               .withColumn("_folded", _folded("id")))
    ids = unresolved.select("principal_id").distinct().withColumn("_folded", _folded("principal_id"))
    return (ids.join(dir_ids, "_folded", "inner")
            .where(F.col("id") != F.col("principal_id"))
            .select("principal_id", F.col("id").alias("directory_id"), "directory_name"))


def directory_name_conflicts(directory: DataFrame) -> DataFrame:
    """Directory ids with two or more distinct non-null display names."""
    return (directory.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_rows"), sorted_set("display_name").alias("names"))
            .where(F.size("names") >= 2))


def cached_names(cache: DataFrame) -> DataFrame:
    """One row per cached id: its smallest non-null cached name and number of cache rows."""
    return (cache.groupBy("principal_id")
            .agg(F.min("principal_name").alias("cached_name"),
                 F.count(F.lit(1)).alias("n_cached")))


def stale_principal_cache(fresh: DataFrame, cache: DataFrame) -> DataFrame:
    """Classify each id of the fresh principals table or the cache.

    ``fresh`` is the output of :func:`resolve_principal_names`. Status, first that
    applies: not_cached, unused (cached but no longer held), renamed, current.
    """
    f = fresh.select("principal_id", F.col("principal_name").alias("fresh_name"),
                     F.lit(True).alias("_held"))
    c = cached_names(cache)
    joined = f.join(c, "principal_id", "full")
    held = F.coalesce(F.col("_held"), F.lit(False))
    n_cached = F.coalesce(F.col("n_cached"), F.lit(0)).cast("bigint")
    status = (F.when(held & (n_cached == 0), "not_cached")
              .when(~held, "unused")
              .when(~F.col("cached_name").eqNullSafe(F.col("fresh_name")), "renamed")
              .otherwise("current"))
    return joined.select("principal_id", "fresh_name", "cached_name",
                         n_cached.alias("n_cached"), status.alias("status"))


def merge_principal_names(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """The refreshed principals table after merging fresh names into the stored one.

    One row per id of ``fresh`` (ids no longer held are removed). The name is the fresh
    directory name when there is one, else the stored name the directory lost, else
    null; ``source`` says which. Merging the result again with the same fresh names
    gives the same table.
    """
    kept = cached_names(stored.select("principal_id", "principal_name"))
    joined = fresh.join(kept, "principal_id", "left")
    name = F.coalesce(F.col("principal_name"), F.col("cached_name"))
    source = (F.when(F.col("principal_name").isNotNull(), "directory")
              .when(F.col("cached_name").isNotNull(), "cache")
              .otherwise("none"))
    return joined.select("principal_id", name.alias("principal_name"), source.alias("source"))


def principal_type_conflicts(inventory: DataFrame) -> DataFrame:
    """Principal ids described with two or more distinct principal types."""
    return (inventory.where(F.col("principal_id").isNotNull())
            .groupBy("principal_id")
            .agg(sorted_set("principal_type").alias("types"), F.count(F.lit(1)).alias("n_rows"))
            .where(F.size("types") >= 2))


def departed_principals(principals: DataFrame, cache: DataFrame, directory: DataFrame) -> DataFrame:
    """(principal_id, last_name) of the distinct ``principals`` that an earlier run knew and the directory no longer has.

    Ids are compared without regard to letter case. ``last_name`` is the smallest stored name.
    """
    known = cache.groupBy(_folded("principal_id").alias("_id")).agg(F.min("principal_name").alias("last_name"))
    present = directory.select(_folded("id").alias("_id")).distinct()
    return (principals.select("principal_id", _folded("principal_id").alias("_id")).join(known, "_id")
            .join(present, "_id", "left_anti").select("principal_id", "last_name"))


def departed_principal_access(access: DataFrame, departed: DataFrame) -> DataFrame:
    """One row per connection and departed principal: its roles, and whether only departed ones own the connection.

    ``access`` has distinct (connection_id, principal_id, role) with a principal. The verdict is
    worked out once per connection, from flags that are combined before they are shuffled.
    """
    marked = access.join(departed.withColumn("_gone", F.lit(True)), "principal_id", "left").withColumn("_gone", F.coalesce("_gone", F.lit(False)))
    owners = marked.where("role = 'Owner'").groupBy("connection_id").agg(F.min("_gone").alias("leaves_no_owner"))
    held = (marked.where("_gone").groupBy("connection_id", "principal_id")
            .agg(F.min("last_name").alias("last_name"), sorted_set("role").alias("roles")))
    return (held.join(owners, "connection_id", "left")
            .select("connection_id", "principal_id", "last_name", "roles", F.coalesce("leaves_no_owner", F.lit(False)).alias("leaves_no_owner")))

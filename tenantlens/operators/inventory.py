"""The connection inventory: listed connections joined to their role assignments.

The inventory has one row per (connection, assignment) pair and one row with null
assignment columns for each connection without any. Its connection side is the latest
state of each listed connection; its assignment side is the de-duplicated union of the
flat export of the older collector and the paged responses of the newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantlens.functions.columns import rename_columns
from tenantlens.schemas import ASSIGNMENT_FIELDS, CONNECTION_COLUMNS, CONNECTION_LISTING
from tenantlens.sources.catalog import run_folder

ASSIGNMENT_TUPLE = ["connection_id", *ASSIGNMENT_FIELDS]

# Marks inventory rows that come from an assignment, as opposed to the single row of a
# connection without any. Internal: the stored table does not carry it.
ASSIGNED = "_assigned"

# A connection with more assignment rows than this is not gathered in one task.
BUSY_CONNECTION_ROWS = 100_000


def latest_listing(listing: DataFrame) -> DataFrame:
    """Current state of each connection: its rows with the latest ``listed_at``, repeats once.

    Exact repeats are removed first, by an aggregation whose map side already collapses
    them, so even a connection delivered many times over reaches the window as a few
    distinct rows.
    """
    cols = [f.name for f in CONNECTION_LISTING.fields]
    newest = F.max("listed_at").over(Window.partitionBy("connection_id"))
    return (listing.select(*cols).distinct()
            .withColumn("_newest", newest)
            .where(F.col("listed_at") == F.col("_newest"))
            .drop("_newest"))


def rename_assignment_export(rows: DataFrame) -> DataFrame:
    """The flat export as it arrives from the older collector, with snake-case columns."""
    return rename_columns(rows)


def scan_role_assignment_pages(pages: DataFrame) -> DataFrame:
    """One row per element of each page's assignment array, tagged with its connection.

    Null or empty arrays and null elements give no row; a page delivered twice gives its
    elements twice.
    """
    return (pages.select("connection_id", "page_seq", "fetched_at",
                         F.explode("assignments").alias("a"))
            .where(F.col("a").isNotNull())
            .select("connection_id", *[F.col(f"a.{f}").alias(f) for f in ASSIGNMENT_FIELDS],
                    "page_seq", "fetched_at"))


def union_assignment_exports(flat: DataFrame, paged: DataFrame) -> DataFrame:
    """Both assignment exports by column name; repeats kept, absent columns null."""
    cols = ["connection_id", *ASSIGNMENT_FIELDS, "fetch_seq", "page_seq", "fetched_at"]
    return flat.unionByName(paged, allowMissingColumns=True).select(*cols)


def assignment_tuples(flat: DataFrame, paged: DataFrame) -> DataFrame:
    """(connection_id, assignment id, principal id, type, role) of both exports, repeats kept."""
    return flat.select(*ASSIGNMENT_TUPLE).unionByName(paged.select(*ASSIGNMENT_TUPLE))


def assignment_set(flat: DataFrame, paged: DataFrame) -> DataFrame:
    """The distinct :func:`assignment_tuples` of both exports."""
    return assignment_tuples(flat, paged).distinct()


def left_join_split(left: DataFrame, right: DataFrame, key: str, marker: str | None = None,
                    skewed: bool = True) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` written as an inner join plus an anti join.

    Spark can split a skewed partition of either side of an inner join at run time, but
    never the non-preserved side of an outer join. Assignments are skewed by
    connection, so the matches come from an inner join and the unmatched left rows
    from an anti join against the distinct right keys. Both read the same left rows with
    a key, so their shuffle is shared; rows with a null key never match and pass by.
    ``marker``, when given, names a boolean column that is true on matched rows.
    Where no key has very many rows of ``right``, ``skewed=False`` keeps it a plain left
    join, which reads each side once.
    """
    right_cols = [c for c in right.columns if c != key]
    cols = [*left.columns, *right_cols, *([marker] if marker else [])]
    if not skewed:
        hits = right.withColumn(marker, F.lit(True)) if marker else right
        joined = left.join(hits, key, "left")
        return (joined.withColumn(marker, F.coalesce(marker, F.lit(False))) if marker else joined).select(*cols)
    keyed, assigned = left.where(F.col(key).isNotNull()), right.where(F.col(key).isNotNull())
    matched = keyed.join(assigned, key, "inner")
    unmatched = keyed.join(assigned.select(key).distinct(), key, "left_anti").unionByName(left.where(F.col(key).isNull()))
    for c in right_cols:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(right.schema[c].dataType))
    if marker:
        matched = matched.withColumn(marker, F.lit(True))
        unmatched = unmatched.withColumn(marker, F.lit(False))
    return matched.select(*cols).unionByName(unmatched.select(*cols))


def attach_assignments(connections: DataFrame, assignments: DataFrame, marker: str | None = None) -> DataFrame:
    """Left-join connection rows to assignment rows on connection_id, keeping multiplicities."""
    return left_join_split(connections, assignments, "connection_id", marker)


def inventory_with_marker(listing: DataFrame, flat: DataFrame, paged: DataFrame) -> DataFrame:
    """The inventory plus the internal ``_assigned`` flag used by the derived reports."""
    connections = latest_listing(listing).select(*CONNECTION_COLUMNS)
    assignments = assignment_set(flat, paged)
    return attach_assignments(connections, assignments, marker=ASSIGNED)


def attach_distinct_assignments(connections: DataFrame, tuples: DataFrame, busy_rows: int = BUSY_CONNECTION_ROWS) -> DataFrame:
    """Left-join connection rows to the distinct ``tuples``, which may repeat, in one shuffle of them.

    Tuples are dealt by connection and sorted once, so copies follow each other and all but
    the first have a row number above their rank; the join uses the same order. Connections with more than ``busy_rows`` tuples are
    counted first, and theirs are de-duplicated across tasks and joined apart. There are
    at most as many such ids as ``busy_rows`` goes into the number of tuples.
    """
    key = "connection_id"
    tuples = tuples.where(F.col(key).isNotNull())
    busy = [r[0] for r in tuples.groupBy(key).count().where(F.col("count") > busy_rows).select(key).collect()]
    is_busy = F.coalesce(F.col(key).isin(busy), F.lit(False)) if busy else F.lit(False)
    few = tuples.where(~is_busy)
    within = Window.partitionBy(key).orderBy(*ASSIGNMENT_FIELDS)
    once = (few.repartition(key).withColumns({"_row": F.row_number().over(within), "_rank": F.rank().over(within)})
            .where("_row = _rank").drop("_row", "_rank"))
    joined = left_join_split(connections.where(~is_busy), once, key, skewed=False)
    if busy:
        joined = joined.unionByName(left_join_split(connections.where(is_busy), tuples.where(is_busy).distinct(), key))
    return joined


def build_inventory(listing: DataFrame, flat: DataFrame, paged: DataFrame) -> DataFrame:
    """The stored connections table: 11 connection columns and 4 assignment columns."""
    return attach_distinct_assignments(latest_listing(listing).select(*CONNECTION_COLUMNS), assignment_tuples(flat, paged))


def unassigned_connections(connections: DataFrame, assignments: DataFrame) -> DataFrame:
    """Listed connection rows that no assignment matches by connection_id."""
    keys = assignments.select("connection_id").where(F.col("connection_id").isNotNull()).distinct()
    return (connections.join(keys, "connection_id", "left_anti")
            .select("connection_id", "connection_name", "connection_type", "connectivity_type"))


def orphan_assignments(assignments: DataFrame, listing: DataFrame, broadcast_ids: int = 1_000_000) -> DataFrame:
    """Distinct assignment tuples whose connection is null or not listed; the inventory drops them.

    ``assignments`` may repeat. The connection ids are compared first, and only tuples of
    unlisted ones are kept, before anything else of them is shuffled. Up to
    ``broadcast_ids`` unlisted ids are sent to every task; more are joined by a shuffle.
    """
    spark = assignments.sparkSession
    path = run_folder(spark, "unlisted_ids")
    ids = assignments.select("connection_id").distinct()
    ids.join(listing.select("connection_id").distinct(), "connection_id", "left_anti").write.parquet(path)
    unlisted = spark.read.schema(ids.schema).parquet(path)
    wanted = F.broadcast(unlisted) if unlisted.count() <= broadcast_ids else unlisted
    return (assignments.join(wanted, assignments.connection_id.eqNullSafe(wanted.connection_id), "left_semi")
            .select(*ASSIGNMENT_TUPLE).distinct())

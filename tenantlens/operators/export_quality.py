"""Checks on the raw exports: repeats, refetches, late arrivals and collector overlap."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantlens.schemas import CONNECTION_LISTING


def repeated_listing_rows(listing: DataFrame) -> DataFrame:
    """Connection ids listed more than once, with how many of their rows differ.

    Identical rows are counted by an aggregation over all columns, whose map side
    collapses copies, before the per-connection aggregation.
    """
    cols = [f.name for f in CONNECTION_LISTING.fields]
    per_row = listing.select(*cols).groupBy(*cols).count()
    return (per_row.groupBy("connection_id")
            .agg(F.sum("count").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_distinct_rows"),
                 F.min("listed_at").alias("first_listed_at"),
                 F.max("listed_at").alias("last_listed_at"))
            .where(F.col("n_rows") >= 2))


def assignment_refetches(rows: DataFrame) -> DataFrame:
    """Assignments delivered more than once by the flat export, and whether copies disagree."""
    values = F.struct("principal_id", "principal_type", "role")
    return (rows.groupBy("connection_id", "connection_role_assignment_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("fetch_seq").alias("n_fetches"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"),
                 F.min(values).alias("_lo"), F.max(values).alias("_hi"))
            .where(F.col("n_rows") >= 2)
            .withColumn("values_differ", ~F.col("_lo").eqNullSafe(F.col("_hi")))
            .drop("_lo", "_hi"))


def late_assignment_arrivals(rows: DataFrame, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Rows fetched earlier than some row that arrived before them (smaller fetch_seq).

    The watermark of a row is the greatest fetched_at over all smaller fetch_seq values,
    a running maximum over the whole export. Rows equal in fetch_seq are copies of one
    fetch, so the running maximum is taken over distinct fetch_seq values (an
    aggregation that collapses copies on the map side), without a global sort in one
    task: fetch_seq is cut at its approximate quantiles into ranges of similar row counts (at
    least one per core of the cluster, about ``rows_per_bucket`` rows each, at most 1,000 ranges
    or one per core), each range takes the running
    maximum of its own values in a window, and the maxima of earlier ranges (one small
    row per range) are carried in by a join. The late fetch_seq values are then joined
    back to the rows, so every copy of a late row is reported.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    cells = max(1_000, parallelism)
    stats = rows.agg(F.percentile_approx("fetch_seq", [i / cells for i in range(1, cells)], 10 * cells).alias("cuts"),
                     F.count(F.lit(1)).alias("n")).first()
    # Enough ranges to keep every core busy, and more once ranges would grow too big.
    n_ranges = min(cells, max(parallelism, math.ceil(stats["n"] / rows_per_bucket)))
    cuts = sorted({float(c) for c in (stats["cuts"] or [])[cells // n_ranges - 1::cells // n_ranges]})
    per_seq = rows.groupBy("fetch_seq").agg(F.max("fetched_at").alias("_at")).where(F.col("fetch_seq").isNotNull())
    ranges = Bucketizer(splits=[-math.inf, *(cuts or [0.0]), math.inf], inputCol="_seq", outputCol="_bucket")
    per_seq = ranges.transform(per_seq.withColumn("_seq", F.col("fetch_seq").cast("double"))).drop("_seq")
    before = (Window.partitionBy("_bucket").orderBy("fetch_seq")
              .rowsBetween(Window.unboundedPreceding, -1))
    local = per_seq.withColumn("_local", F.max("_at").over(before))
    per_bucket = per_seq.groupBy("_bucket").agg(F.max("_at").alias("_bucket_max"))
    earlier = (per_bucket.withColumn(
        "_carried", F.max("_bucket_max").over(
            Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .select("_bucket", "_carried"))
    late = (local.join(earlier, "_bucket", "left")
            .withColumn("watermark_at", F.greatest("_local", "_carried"))
            .where(F.col("_at") < F.col("watermark_at"))
            .select("fetch_seq", "watermark_at"))
    return (rows.join(late, "fetch_seq", "inner")
            .where(F.col("fetched_at") < F.col("watermark_at"))
            .select("fetch_seq", "connection_role_assignment_id", "fetched_at", "watermark_at",
                    ((F.unix_micros("watermark_at") - F.unix_micros("fetched_at"))
                     / F.lit(1_000_000.0)).alias("lateness_seconds")))


def assignment_export_overlap(flat: DataFrame, paged: DataFrame) -> DataFrame:
    """Connections whose assignments came through both collectors, and where they differ."""
    ids = ["connection_id", "connection_role_assignment_id"]
    both = (flat.select(*ids, F.lit(1).alias("_flat"), F.lit(0).alias("_paged"))
            .unionByName(paged.select(*ids, F.lit(0).alias("_flat"), F.lit(1).alias("_paged"))))
    per_id = both.where(F.col("connection_id").isNotNull()).groupBy(*ids).agg(
        F.sum("_flat").alias("_flat"), F.sum("_paged").alias("_paged"))
    named = F.col("connection_role_assignment_id").isNotNull()
    return (per_id.groupBy("connection_id")
            .agg(F.sum("_flat").alias("n_flat"), F.sum("_paged").alias("n_paged"),
                 F.count_if(named & (F.col("_paged") == 0)).alias("n_only_flat"),
                 F.count_if(named & (F.col("_flat") == 0)).alias("n_only_paged"))
            .where((F.col("n_flat") > 0) & (F.col("n_paged") > 0)))

"""Cheap estimates over the inventory: distinct principals, quantiles, heavy hitters.

Each estimate comes with a stated error bound and is computed by one pass with small,
mergeable per-partition summaries instead of an exact group-by over all keys.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.operators.inventory import ASSIGNED


def approx_distinct_principals_by_connection_type(inventory: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null principals per connection type.

    ``rsd`` is the relative standard deviation; 0.01 keeps estimates well inside 5%.
    """
    return (inventory.groupBy("connection_type")
            .agg(F.approx_count_distinct("principal_id", rsd).cast("double").alias("n_principals_est")))


QUANTILES = (0.5, 0.9, 0.99)


def approx_quantiles(values: DataFrame, column: str, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles of one column: one row per q with a value from the data.

    The rank error is at most N / accuracy.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (values.agg(F.percentile_approx(column, qs, accuracy).alias("_v"))
            .select(F.posexplode("_v").alias("_i", "value"))
            .select(qs[F.col("_i")].alias("q"), F.col("value").cast("bigint").alias("value")))


def approx_heavy_principals(inventory: DataFrame, share: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """Principals holding at least ``share`` of all assignment rows, with estimated counts.

    One aggregation over a frequent-items sketch of at most ``tracked`` principals per task,
    whose parts merge. An estimate is never below the true count and at most
    3.5 / ``tracked`` of all rows above it, so every principal at or above the share is
    reported and none that is below it by more than that error.
    """
    reported = math.ceil(1 / (share - 3.5 / tracked)) + 1  # no more principals can reach the share
    rows = inventory.where(F.col(ASSIGNED) & F.col("principal_id").isNotNull())
    top = rows.agg(F.expr(f"approx_top_k(principal_id, {reported}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (top.select(F.explode("top").alias("t"), "total")
            .where(F.col("t.count") >= F.col("total") * F.lit(share))
            .select(F.col("t.item").alias("principal_id"), F.col("t.count").alias("n_rows_est")))

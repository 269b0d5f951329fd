"""The access report: who can use each connection, and in what role."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.schemas import ACCESS_REPORT_COLUMNS


def report_columns(joined: DataFrame) -> DataFrame:
    """Keep the ten report columns, dropping security settings and the assignment id."""
    return joined.select(*ACCESS_REPORT_COLUMNS)


def access_report(connections: DataFrame, principals: DataFrame) -> DataFrame:
    """Left-join inventory rows to the principals table on principal_id.

    principal_id and principal_name come from the principals side, so both are null
    when the principals table lacks the id. A principals id present twice doubles the
    matching rows. Connections are skewed by principal (a tenant-wide group holds a
    large share), and only the preserved side of an outer join can be split at run
    time, which is the large side here.
    """
    c = connections.alias("c")
    p = principals.select("principal_id", "principal_name").alias("p")
    joined = c.join(p, F.col("c.principal_id") == F.col("p.principal_id"), "left")
    return joined.select(
        *[F.col(f"c.{name}") for name in ACCESS_REPORT_COLUMNS[:6]],
        F.col("p.principal_id"),
        F.col("c.principal_type"),
        F.col("p.principal_name"),
        F.col("c.role"),
    )


def named_access_report(connections: DataFrame, names: DataFrame) -> DataFrame:
    """The report with fresh names: the inventory's own principal_id, and its name.

    ``names`` maps principal_id to principal_name, one row per id (a resolved
    principals table, or directory names). Every inventory row gives exactly one row.
    """
    c = connections.alias("c")
    n = names.select("principal_id", "principal_name").alias("n")
    joined = c.join(n, F.col("c.principal_id") == F.col("n.principal_id"), "left")
    return joined.select(
        *[F.col(f"c.{name}") for name in ACCESS_REPORT_COLUMNS[:7]],
        F.col("c.principal_type"),
        F.col("n.principal_name"),
        F.col("c.role"),
    )


def report_name_coverage(report: DataFrame) -> DataFrame:
    """Per connection type: report rows, rows with a principal, rows with a name, and the share."""
    agg = report.groupBy("connection_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("principal_id").alias("n_with_principal"),
        F.count("principal_name").alias("n_named"),
    )
    share = F.when(F.col("n_with_principal") > 0,
                   F.col("n_named").cast("double") / F.col("n_with_principal"))
    return agg.withColumn("named_share", share)

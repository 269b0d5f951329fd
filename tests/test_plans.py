"""Plan shape: no Python in the plans, filters and column pruning reach the Parquet scan."""

import pytest

from tests.jobs import all_jobs

# The one job that runs a pandas function: the per-partition frequent-items summary.
PYTHON_ALLOWED = set()
EAGER = {"late_assignment_arrivals"}


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(all_jobs()) - PYTHON_ALLOWED - {
    "stream_grant_changes", "stream_deployment_create_changes", "stream_assignment_ingest",
    "stream_listing_upsert"}))
def test_no_python_in_plan(spark, small_dir, name):
    plan = physical_plan(all_jobs()[name](spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, (name, node)


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = physical_plan(all_jobs()["principal_access_counts"](spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "assignment_rows" in line]
    assert scans
    for line in scans:
        assert "IsNotNull(principal_id)" in line
        assert "fetched_at" not in line and "fetch_seq" not in line
    # Rows without a principal cannot count, so the unassigned-connection branch is gone.
    assert "LeftAnti" not in plan


def test_busiest_principal_filters_the_exports_before_they_are_combined(spark, small_dir):
    plan = all_jobs()["connections_of_principal"](spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    combined, exports = plan.split("Union", 1)
    assert "scalar-subquery" not in combined
    assert "= scalar-subquery" in exports



SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_connection_is_split_in_the_inventory_join(spark):
    from pyspark.sql import functions as F

    from tenantlens import schemas
    from tenantlens.operators import inventory as inv

    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        conns = spark.range(1000).select(F.concat(F.lit("c"), F.col("id").cast("string")).alias("connection_id"))
        for c in inv.CONNECTION_COLUMNS[1:]:
            conns = conns.withColumn(c, F.lit(None).cast(schemas.CONNECTION_LISTING[c].dataType))
        # A third of all assignments sit on connection c0.
        assign = spark.range(60000).select(
            F.when(F.col("id") % 3 == 0, F.lit("c0"))
             .otherwise(F.concat(F.lit("c"), (F.col("id") % 1000).cast("string"))).alias("connection_id"),
            F.concat(F.lit("a"), F.col("id").cast("string")).alias("connection_role_assignment_id"),
            F.concat(F.lit("p"), (F.col("id") % 97).cast("string")).alias("principal_id"),
            F.lit("User").alias("principal_type"), F.lit("User").alias("role")).distinct()
        split = inv.attach_assignments(conns, assign)
        rows = split.collect()
        assert len(rows) == 60000
        assert "SortMergeJoin(skew=true)" in physical_plan(split)
        plain = conns.join(assign, "connection_id", "left")
        assert len(plain.collect()) == 60000
        assert "skew=true" not in physical_plan(plain)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_principal_is_split_in_the_report_join(spark):
    from pyspark.sql import functions as F

    from tenantlens.operators import report

    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        # A third of all inventory rows belong to principal g0, as a tenant-wide group would.
        inventory = spark.range(60000).select(
            F.concat(F.lit("c"), (F.col("id") % 5000).cast("string")).alias("connection_id"),
            *[F.lit("x").alias(c) for c in ["connection_name", "gateway_id", "connectivity_type",
                                             "connection_path", "connection_type"]],
            F.when(F.col("id") % 3 == 0, F.lit("g0"))
             .otherwise(F.concat(F.lit("p"), (F.col("id") % 900).cast("string"))).alias("principal_id"),
            F.lit("Group").alias("principal_type"), F.lit("User").alias("role"))
        principals = spark.range(900).select(
            F.concat(F.lit("p"), F.col("id").cast("string")).alias("principal_id"),
            F.lit("name").alias("principal_name")).union(
            spark.createDataFrame([("g0", "All staff")], "principal_id string, principal_name string"))
        joined = report.access_report(inventory, principals)
        assert len(joined.collect()) == 60000
        assert "SortMergeJoin(skew=true)" in physical_plan(joined)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)

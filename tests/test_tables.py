"""Stored tables and the access-report view: atomic overwrite, self-overwrite, failure, listing."""

import pytest
from pyspark.sql import functions as F

from tenantlens.sources.catalog import create_namespace, list_tables, publish_view, write_snapshot


def frame(spark, start, n):
    return spark.range(start, start + n).select(F.col("id").cast("string").alias("k"), F.col("id").alias("v"))


def values(df):
    return sorted(r.v for r in df.collect())


def test_second_write_replaces_first(spark):
    ns = create_namespace(spark)
    write_snapshot(frame(spark, 0, 5), ns, "t")
    name = write_snapshot(frame(spark, 100, 3), ns, "t")
    assert values(spark.table(name)) == [100, 101, 102]


@pytest.mark.parametrize("persisted", [False, True])
def test_overwrite_from_itself_loses_nothing(spark, persisted):
    ns = create_namespace(spark)
    name = write_snapshot(frame(spark, 0, 10), ns, "t")
    derived = spark.table(name).where("v % 2 = 0").withColumn("v", F.col("v") + 1000)
    if persisted:
        derived = derived.persist()
    write_snapshot(derived, ns, "t")
    assert values(spark.read.table(name)) == [1000, 1002, 1004, 1006, 1008]
    if persisted:
        derived.unpersist()


def test_failed_write_leaves_old_snapshot(spark):
    ns = create_namespace(spark)
    name = write_snapshot(frame(spark, 0, 4), ns, "t")
    failing = frame(spark, 0, 4).withColumn(
        "v", F.when(F.col("v") == 3, F.raise_error(F.lit("stop"))).otherwise(F.col("v")).cast("bigint"))
    with pytest.raises(Exception):
        write_snapshot(failing, ns, "t")
    assert values(spark.table(name)) == [0, 1, 2, 3]
    write_snapshot(frame(spark, 7, 1), ns, "t")
    assert values(spark.table(name)) == [7]


def test_schema_may_only_grow_at_the_end(spark):
    ns = create_namespace(spark)
    name = write_snapshot(frame(spark, 0, 2), ns, "t")
    with pytest.raises(ValueError):
        write_snapshot(frame(spark, 0, 2).select("v", "k"), ns, "t")
    write_snapshot(frame(spark, 5, 2).withColumn("extra", F.lit("x")), ns, "t")
    assert spark.table(name).columns == ["k", "v", "extra"]
    assert sorted((r.v, r.extra) for r in spark.table(name).collect()) == [(5, "x"), (6, "x")]


def test_view_follows_rewrites_and_listing(spark):
    ns = create_namespace(spark)
    conns = spark.createDataFrame(
        [("c1", "n", None, "Cloud", "p", "SQL", "p1", "User", "Owner")],
        "connection_id string, connection_name string, gateway_id string, connectivity_type string, "
        "connection_path string, connection_type string, principal_id string, principal_type string, role string")
    write_snapshot(conns, ns, "connections")
    write_snapshot(spark.createDataFrame([("p1", "Old")], "principal_id string, principal_name string"),
                   ns, "principals")
    view = publish_view(spark, ns)
    assert spark.table(view).first().principal_name == "Old"
    assert "ShuffledHashJoin" in spark.table(view)._jdf.queryExecution().executedPlan().toString()
    write_snapshot(spark.createDataFrame([("p1", "New")], "principal_id string, principal_name string"),
                   ns, "principals")
    assert spark.table(view).first().principal_name == "New"
    spark.range(1).createOrReplaceTempView("some_temp_view")
    names = sorted(r.table_name for r in list_tables(spark, ns).collect())
    assert names == ["connections", "connections_principals_view", "principals"]


def test_inventory_and_upsert_reruns_change_nothing(spark, odd_dir):
    from tenantlens.plans import access_jobs, inventory_jobs
    from tests.compare import norm

    def rows(df):
        return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)

    ns = create_namespace(spark)
    first = rows(inventory_jobs.build_connection_inventory(spark, odd_dir, ns))
    second = rows(inventory_jobs.build_connection_inventory(spark, odd_dir, ns))
    assert first == second
    access_jobs.resolve_principal_names(spark, odd_dir, ns)
    merged = rows(access_jobs.upsert_principal_names(spark, odd_dir, ns))
    again = rows(access_jobs.upsert_principal_names(spark, odd_dir, ns))
    assert merged == again
    sources = {r[2] for r in merged}
    assert sources <= {"directory", "cache", "none"} and "directory" in sources


def test_access_changes_job_first_run_adds_all_then_nothing(spark, odd_dir):
    from tenantlens.plans import inventory_jobs

    ns = create_namespace(spark)
    first = inventory_jobs.inventory_access_changes(spark, odd_dir, ns)
    access = spark.table(f"{ns}.connections").where("principal_id IS NOT NULL").select(
        "connection_id", "principal_id", "principal_type", "role").distinct().count()
    assert first.count() == access and {r.change for r in first.collect()} == {"added"}
    second = inventory_jobs.inventory_access_changes(spark, odd_dir, ns)
    assert second.count() == 0

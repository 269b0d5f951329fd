"""Operators on a few made-up rows with results written out by hand."""

import pytest

from tenantlens.operators import audit, deployments, inventory, principals, usage
from tenantlens.plans import access_jobs


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def assignments(spark):
    return spark.createDataFrame(
        [("c1", "a1", "p1", "User", "Owner"), ("c1", "a2", "p2", "Group", "User"), ("c2", "a3", "p1", "User", "User"),
         ("c2", "a4", "p1", "User", "Owner"), ("c3", "a5", None, "User", "User"), ("c9", "a6", "P1", "User", "Owner"),
         (None, "a7", "p2", "Group", "User")],
        "connection_id string, connection_role_assignment_id string, principal_id string, principal_type string, role string")


@pytest.fixture(scope="module")
def listed(spark):
    return spark.createDataFrame(
        [("c1", "one", "Cloud", "SQL"), ("c2", "two", "Cloud", "SQL"), ("c3", "three", "Cloud", "Web"), ("c4", None, "Cloud", "Web"),
         (None, "no id", "Cloud", "Web")], "connection_id string, connection_name string, connectivity_type string, connection_type string")


@pytest.mark.parametrize("skewed", [True, False])
def test_left_join_keeps_unmatched_and_null_keys(listed, assignments, skewed):
    got = inventory.left_join_split(listed, assignments, "connection_id", "hit", skewed).select(
        "connection_name", "connection_role_assignment_id", "hit")
    assert rows(got) == sorted([("one", "a1", True), ("one", "a2", True), ("two", "a3", True), ("two", "a4", True),
                                ("three", "a5", True), (None, None, False), ("no id", None, False)], key=str)


def test_inventory_join_shares_a_shuffle(spark, listed, assignments, tmp_path):
    listed.write.parquet(f"{tmp_path}/l")
    assignments.write.parquet(f"{tmp_path}/a")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = inventory.left_join_split(spark.read.parquet(f"{tmp_path}/l"), spark.read.parquet(f"{tmp_path}/a"), "connection_id")
        joined.collect()
        assert "ReusedExchange" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("busy_rows", [1, 3, 100])
def test_repeated_assignments_are_attached_once(assignments, listed, busy_rows):
    got = inventory.attach_distinct_assignments(listed, assignments.union(assignments), busy_rows)
    assert rows(got) == rows(inventory.attach_assignments(listed, assignments))


def test_assignments_are_shuffled_once_for_the_stored_inventory(assignments, listed):
    plan = inventory.attach_distinct_assignments(listed, assignments)._jdf.queryExecution().executedPlan().toString()
    whole = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "connection_role_assignment_id" in line.split("hashpartitioning")[1]]
    assert "REPARTITION_BY_COL" in plan and not whole


def test_stored_inventory_joins_ordinary_connections_once(assignments, listed):
    plan = inventory.attach_distinct_assignments(listed, assignments)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and "Join LeftOuter" in plan


def test_unassigned_and_orphans(listed, assignments):
    assert {r[0] for r in rows(inventory.unassigned_connections(listed, assignments))} == {None, "c4"}
    assert {r[1] for r in rows(inventory.orphan_assignments(assignments, listed))} == {"a6", "a7"}


@pytest.mark.parametrize("broadcast_ids", [0, 10])
def test_orphans_are_found_before_whole_tuples_are_shuffled(assignments, listed, broadcast_ids):
    orphans = inventory.orphan_assignments(assignments.union(assignments), listed, broadcast_ids)
    assert sorted(r[1] for r in rows(orphans)) == ["a6", "a7"]
    plan = orphans._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi") and plan.count("Aggregate") == 1


def test_distinct_keys_and_type_conflicts(spark, assignments):
    assert {r[0] for r in rows(principals.distinct_keys(assignments, "principal_id"))} == {"p1", "p2", "P1", None}
    mixed = spark.createDataFrame([("p", "User"), ("p", "Group"), ("q", "User"), ("q", None)], "principal_id string, principal_type string")
    assert rows(principals.principal_type_conflicts(mixed)) == [("p", ["Group", "User"], 2)]


def test_principal_access_counts(assignments):
    assert rows(usage.principal_access_counts(assignments)) == [("P1", 1, 1, 1), ("p1", 2, 3, 2), ("p2", 1, 2, 0)]


def test_case_variants_fold_letter_by_letter(spark):
    unresolved = spark.createDataFrame([("ΑΣ",), ("ABC",), ("abc",)], "principal_id string")
    directory = spark.createDataFrame([("ας", "final"), ("ασ", "inner"), ("abc", "x")], "id string, display_name string")
    assert rows(principals.case_variant_principal_ids(unresolved, directory)) == [("ABC", "abc", "x"), ("ΑΣ", "ασ", "inner")]


def test_merged_names(spark):
    fresh = spark.createDataFrame([("a", "new"), ("b", None), ("c", None)], "principal_id string, principal_name string")
    stored = spark.createDataFrame([("a", "old"), ("b", "y"), ("b", "x"), ("gone", "z")], "principal_id string, principal_name string")
    assert rows(principals.merge_principal_names(fresh, stored)) == [("a", "new", "directory"), ("b", "x", "cache"), ("c", None, "none")]


def test_binding_status_counts_only_stages_with_an_id(spark):
    bound = spark.createDataFrame([("p", 0, "s0", "w", "bound"), ("p", 1, None, "w", "bound"), ("p", 1, None, "v", "bound")],
                                  "pipeline_id string, stage_order int, stage_id string, workspace_id string, status string")
    row = deployments.deployment_binding_status(bound).first()
    assert (row.n_stages, row.n_bound_stages, row.n_conflicts) == (1, 1, 0)


def test_spellings_of_a_path(spark):
    paths = ["\thttp://h/a ", "HTTP://h:80/a /", "http://h/a", "/", " ", ""]
    df = spark.createDataFrame([(f"c{i}", "Web", "Cloud", None, p) for i, p in enumerate(paths)],
                               "connection_id string, connection_type string, connectivity_type string, gateway_id string, connection_path string")
    assert {r.connection_path for r in audit.near_duplicate_connections(df).collect()} == set(paths[:3])


def test_principals_table_survives_every_job_order(spark, odd_dir):
    from tenantlens.sources.catalog import create_namespace

    ns = create_namespace(spark)
    jobs = (access_jobs.access_report_from_exports, access_jobs.upsert_principal_names,
            access_jobs.access_report_from_exports, access_jobs.resolve_principal_names, access_jobs.upsert_principal_names)
    for job in jobs:
        assert job(spark, odd_dir, ns).count() > 0
        assert spark.table(f"{ns}.principals").columns == ["principal_id", "principal_name"]


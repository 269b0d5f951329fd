"""Merge plans, change plans, departed access, profiles and raw exports on small made-up tables, with results written by hand."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from tenantlens.operators import audit, changes, deployments, principals, usage
from tenantlens.operators.numbering import number_within
from tenantlens.plans.audit_jobs import connection_audit
from tenantlens.plans.inventory_jobs import build_connection_inventory, inventory_from_raw_exports
from tenantlens.functions.columns import EXPORT_HEADERS
from tenantlens.schemas import EXPORT_SCHEMAS

CONNECTIONS = "connection_id string, connection_type string, connection_path string, connectivity_type string, gateway_id string"


def build_small_exports(spark, folder):
    """Made-up exports: two connections to one target and a single one, each with one user."""
    rows = {name: [] for name in ("connection_listing", "assignment_rows", "assignment_pages", "directory_objects")}
    at = datetime.datetime(2026, 1, 1)
    for n, (c, path, user, role) in enumerate([("a", "db", "u", "Owner"), ("b", "db", "v", "User"), ("z", "other", "u", "Owner")]):
        rows["connection_listing"].append({"connection_id": c, "connection_type": "SQL", "connection_path": path, "connectivity_type": "Cloud", "listed_at": at})
        rows["assignment_rows"].append({"connection_id": c, "connection_role_assignment_id": f"r{n}", "principal_id": user, "principal_type": "User",
                                        "role": role, "fetch_seq": n, "fetched_at": at})
    for name, some in rows.items():
        schema = EXPORT_SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in some], schema).write.parquet(f"{folder}/{name}.parquet")


def same(df, *rows):
    assert sorted(map(repr, (tuple(r) for r in df.collect()))) == sorted(map(repr, rows))


def test_workspace_ids_are_escaped_as_json(spark):
    odd = "".join(map(chr, range(1, 32))) + '"\\/\x7fé 😀'
    bound = spark.createDataFrame([("p", 0, "s", odd, "bound")], "pipeline_id string, stage_order int, stage_id string, workspace_id string, status string")
    body = changes.binding_changes(bound).first().body
    assert json.loads(body) == {"workspaceId": odd}
    assert r'\u0001' in body and r'\b\t\n\u000B\f\r' in body and r'\u001F\"\\/' in body and "é 😀" in body


def test_numbers_within_a_group_that_holds_most_rows(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 50 == 0, F.col("id") % 7).otherwise(100).alias("g"), F.xxhash64("id").alias("place"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_within(rows, "g", ["place"], "n").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = {}
    for r in sorted(numbered, key=lambda r: (r.g, r.place)):
        groups.setdefault(r.g, []).append(r.n)
    assert len(groups) == 8 and all(n == list(range(1, len(n) + 1)) for n in groups.values())


def test_deployment_requests_and_what_is_held_back(spark):
    known = spark.createDataFrame([("p",)], "pipeline_id string")
    grants = spark.createDataFrame([(5, "p", "late", True, "u", "User"), (2, "p", "first", True, "u", "User"), (3, "p", "bad", False, None, None),
                                    (4, "q", "lost", True, "u", "User"), (6, None, "none", True, "u", "User")],
                                   "grant_id long, pipeline_id string, payload string, is_valid boolean, grant_principal_id string, grant_principal_type string")
    bound = spark.createDataFrame([("p", 0, "s0", "w", "bound"), ("p", 0, "s0", "w", "bound"), ("p", 1, "s1", "w", "bound"), ("p", 1, "s1", "v", "bound"),
                                   ("p", 2, None, "w", "bound"), ("p", 3, None, "w", "no_stage"), ("p", 4, "s4", None, "no_workspace"),
                                   ("p", 5, "s5", "w", "bound"), ("p", 5, "t5", "w", "bound")],
                                  "pipeline_id string, stage_order int, stage_id string, workspace_id string, status string")
    to_send, held_back = changes.deployment_requests(known, grants, bound)
    same(to_send, ("p", 0, 2, "grant_role", "deploymentPipelines/p/roleAssignments", "first"),
         ("p", 1, 0, "bind_workspace", "deploymentPipelines/p/stages/s0/assignWorkspace", '{"workspaceId":"w"}'))
    same(held_back, ("q", 4, None, "deployment_not_created"), ("p", None, 1, "conflicting_workspaces"), ("p", None, 2, "stage_without_id"),
         ("p", None, 3, "binding_without_stage"), ("p", None, 5, "conflicting_stages"))


@pytest.fixture(scope="module")
def connections(spark):
    """Made-up connections: a group of three without a gateway, one of two, and single ones."""
    rows = [(c, "SQL", "db", "Cloud", None) for c in "abc"] + [(c, "Web", "url", "Cloud", "g") for c in "xy"] + [
        ("z", "Web", "URL", "Cloud", "g"), ("n", "SQL", None, "Cloud", None), ("m", "SQL", None, "Cloud", None)]
    return spark.createDataFrame([*rows, rows[0]], CONNECTIONS)


def test_merging_keeps_every_grant(spark, connections):
    grants = spark.createDataFrame([("a", "u", "User", "Owner"), ("b", "u", "User", "User"), ("b", "v", None, "User"), ("c", "v", None, "User"),
                                    ("c", "u", None, "User"), ("y", "u", "User", "Owner"), ("z", "w", "User", "Owner")],
                                   "connection_id string, principal_id string, principal_type string, role string")
    kept = audit.connections_to_keep(connections, grants)
    same(kept.select("connection_id", "kept_connection_id"), *((c, "b") for c in "abc"), ("x", "y"), ("y", "y"))
    group = ("SQL", "db", "Cloud", None, "b")
    same(audit.missing_grants(kept, grants), (*group, "u", "User", "Owner"), (*group, "u", None, "User"))


def test_connection_issues(spark, connections):
    grants = spark.createDataFrame([("a", "u", "User"), ("b", "u", "Owner"), ("c", "u", "Owner"), ("x", "v", "Owner"), ("z", "w", "Owner")],
                                   "connection_id string, principal_id string, role string")
    names = spark.createDataFrame([("w", "Wim")], "principal_id string, principal_name string")
    owners = usage.connection_owner_names(connections, grants, names)
    issues = audit.connection_issues(connections, grants, audit.access_mismatches(connections, grants), owners)
    same(issues, *((c, "duplicate", 0) for c in "abcxy"), *((c, "role_mismatch", 1) for c in "abc"), ("x", "partial_access", 1), ("y", "partial_access", 1),
         ("a", "no_owner", 0), ("b", "unnamed_owner", 1), ("c", "unnamed_owner", 1), ("x", "unnamed_owner", 1),
         ("y", "unassigned", 0), ("n", "unassigned", 0), ("m", "unassigned", 0))


@pytest.mark.parametrize("sent_hashes", [0, 100])
def test_mismatches_need_only_the_access_to_duplicates(spark, connections, sent_hashes):
    grants = spark.createDataFrame([("a", "u", "User"), ("b", "u", "Owner"), ("c", "u", None), ("x", "v", "Owner"), ("z", "w", "Owner"), ("gone", "w", "User")] * 2,
                                   "connection_id string, principal_id string, role string")
    members = audit.group_members(connections)
    access = audit.access_to(members, grants, sent_hashes)
    assert {r.connection_id for r in access.collect()} == ({*"abcx"} if sent_hashes else {*"abcxz", "gone"})
    assert "Exchange hashpartitioning" not in access._jdf.queryExecution().sparkPlan().toString()
    same(audit.access_mismatches(members, access), *map(tuple, audit.access_mismatches(connections, grants).collect()))
    owners = usage.connection_owner_names(connections, grants, spark.createDataFrame([("w", "Wim")], "principal_id string, principal_name string"))
    expected = audit.connection_issues(connections, grants, audit.access_mismatches(connections, grants), owners)
    same(audit.connection_issues(connections, grants, audit.access_mismatches(members, access), owners, members=members), *map(tuple, expected.collect()))


def test_audit_shuffles_no_access_of_single_connections(spark, tmp_path, monkeypatch):
    """The role sets of the stored audit come from duplicates alone."""
    seen = []
    mismatches = audit.access_mismatches
    monkeypatch.setattr(audit, "access_mismatches", lambda members, access: seen.append(access) or mismatches(members, access))
    build_small_exports(spark, tmp_path)
    issues = connection_audit(spark, str(tmp_path))
    assert {r.connection_id for r in seen[0].collect()} == {"a", "b"}
    same(issues, ("a", "duplicate", 0), ("b", "duplicate", 0), ("a", "partial_access", 2), ("b", "partial_access", 2),
         ("a", "unnamed_owner", 1), ("b", "no_owner", 0), ("z", "unnamed_owner", 1))


def test_departed_principals_differ_in_case_only(spark):
    access = spark.createDataFrame([("c", "ID-1", "Owner"), ("c", "ID-1", None), ("c", "id-2", "User"), ("d", "id-1", "Owner"), ("d", "id-2", "Owner"),
                                    ("e", "never", "Owner"), ("e", "id-1 ", "User")], "connection_id string, principal_id string, role string")
    cache = spark.createDataFrame([("id-1", "Zoe"), ("Id-1", "Ann"), ("ID-2", "Bo")], "principal_id string, principal_name string")
    directory = spark.createDataFrame([("iD-2",)], "id string")
    departed = principals.departed_principals(access.select("principal_id").distinct(), cache, directory)
    same(departed, ("ID-1", "Ann"), ("id-1", "Ann"))
    same(principals.departed_principal_access(access, departed), ("c", "ID-1", "Ann", ["Owner"], True), ("d", "id-1", "Ann", ["Owner"], False))


def test_profiles_hold_exactly_the_same_access(spark):
    access = spark.createDataFrame([("c", "u", None), ("d", "u", "User"), ("d", "b", "User"), ("c", "b", None), ("c", "x", "User"), ("c", "y", None),
                                    ("d", "y", "User"), ("e", "y", "User")], "connection_id string, principal_id string, role string")
    same(usage.access_profiles(access), ("u", "b", 2, 2), ("b", "b", 2, 2))


def test_reconciled_deployments(spark):
    stage = lambda name, public=True: {"displayName": name, "description": "d", "isPublic": public}
    doc = lambda name, *stages, **more: json.dumps({"displayName": name, "description": "d", "stages": list(stages), **more})
    specs = spark.createDataFrame([(1, 5, True, doc("A", stage("old"))), (2, 5, True, doc("A", stage("Dev"), stage("Prod"))), (3, 9, False, "{"),
                                   (4, 1, True, doc("B", stage("Dev"))), (5, 1, True, doc("C", stage("Dev")))],
                                  "spec_id long, submitted_at long, is_valid boolean, payload string")
    created = spark.createDataFrame([(doc("A", stage("Dev"), stage("Prod", False), stage("Test"), id="p1"),), (doc("B", stage("Dev"), id="p2"),),
                                     (doc("a", id="p3"),), (doc("B", stage("Dev")),), ('{"id":"p4","displayName":"A"}',)], "response string")
    same(deployments.reconcile_deployments(deployments.latest_wanted(specs), created),
         ("A", 2, "p1", "differs", False, [1, 2]), ("A", 2, "p4", "differs", True, [0, 1]), ("B", 4, "p2", "matches", False, []),
         ("C", 5, None, "to_create", None, None), ("a", None, "p3", "not_requested", None, None))


def test_raw_exports_give_the_same_inventory(spark, small_dir, tmp_path):
    headers = {new: raw for raw, new in EXPORT_HEADERS.items()}
    for name in ("connection_listing", "assignment_rows", "assignment_pages"):
        df = spark.read.parquet(f"{small_dir}/{name}.parquet").withColumnsRenamed(headers).withColumn("extra", F.lit(1))
        if name == "assignment_pages":  # fields in another order, and one more
            fields = ["role", "principal_type", "connection_role_assignment_id", "principal_id"]
            df = df.withColumn("assignments", F.transform("assignments", lambda a: F.when(a.isNotNull(), F.struct(
                F.lit("x").alias("Extra"), *(a[f].alias(headers[f]) for f in fields)))))
        df.select(*reversed(df.columns)).write.parquet(str(tmp_path / f"{name}.parquet"))
    got, expected = inventory_from_raw_exports(spark, str(tmp_path)), build_connection_inventory(spark, small_dir)
    assert got.schema == expected.schema and got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_raw_exports_with_clashing_or_missing_headers_are_refused(spark, small_dir, tmp_path):
    for folder, change in (("clash", lambda df: df.withColumn("Connection Id", F.lit("x"))), ("missing", lambda df: df.drop("connection_id"))):
        for name in ("connection_listing", "assignment_rows", "assignment_pages"):
            change(spark.read.parquet(f"{small_dir}/{name}.parquet")).write.parquet(str(tmp_path / folder / f"{name}.parquet"))
        with pytest.raises(ValueError):
            inventory_from_raw_exports(spark, str(tmp_path / folder), "refused_exports")
    assert not spark.catalog.databaseExists("refused_exports")

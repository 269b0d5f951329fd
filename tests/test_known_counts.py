"""Counts, export checks and change rows on a few made-up rows, with results written out by hand."""

from datetime import datetime

import pytest

from tenantlens import schemas
from tenantlens.operators import changes, deployments, export_quality, principals, usage
from tenantlens.operators.inventory import ASSIGNED

DAY1, DAY2 = datetime(2024, 5, 1), datetime(2024, 5, 2)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def same(df, *expected):
    assert rows(df) == sorted(expected, key=str)


@pytest.fixture(scope="module")
def held(spark):
    """An inventory: a repeated principal, a null one, no gateway, and a connection nobody uses."""
    return spark.createDataFrame(
        [("c1", "one", "SQL", "g1", "p1", "User", "Owner", True), ("c1", "one", "SQL", "g1", "p2", "Group", "User", True),
         ("c2", "two", "SQL", "g1", "p1", "User", "User", True), ("c2", "two", "SQL", "g1", "p1", "User", "Owner", True),
         ("c3", "three", "Web", "g2", None, "User", "User", True), ("c4", None, "Web", None, "p2", "Group", "User", True),
         ("c5", "five", "Web", "g2", None, None, None, False)],
        "connection_id string, connection_name string, connection_type string, gateway_id string, principal_id string, "
        f"principal_type string, role string, `{ASSIGNED}` boolean")


@pytest.fixture(scope="module")
def names(spark):
    return spark.createDataFrame([("p1", "Ann")], "principal_id string, principal_name string")


def test_gateway_load(held):
    same(usage.gateway_connection_load(held), ("g1", 2, 4, 2), ("g2", 2, 1, 0))


def test_access_by_type_and_role(held):
    same(usage.access_by_type_and_role(held), ("User", "Owner", 2, 2, 1), ("User", "User", 2, 2, 1), ("Group", "User", 2, 2, 1))


def test_top_principals_break_ties_by_id(held, names):
    counts = usage.principal_access_counts(held)
    same(usage.principal_access_top_k(counts, names, 1), (1, "p1", "Ann", 2))
    same(usage.principal_access_top_k(counts, names, 5), (1, "p1", "Ann", 2), (2, "p2", None, 2))


def test_connections_of_the_busiest_and_of_a_given_principal(held):
    same(usage.connections_of_principal(held), ("c1", "one", "SQL", ["Owner"]), ("c2", "two", "SQL", ["Owner", "User"]))
    same(usage.connections_of_principal(held, "p2"), ("c1", "one", "SQL", ["User"]), ("c4", None, "Web", ["User"]))


def test_connections_of_the_busiest_principal(spark):
    schema = "principal_id string, connection_id string, connection_name string, connection_type string, role string"
    held = spark.createDataFrame([(None, "c1", "one", "SQL", "User")] * 3 + [("", "c1", "one", "SQL", None)] * 2
                                 + [("p1", "c2", "two", "SQL", "User"), ("p1", "c2", "2", None, "User")], schema)
    same(usage.connections_of_principal(held), ("c1", "one", "SQL", []))
    same(usage.connections_of_principal(held.where("principal_id = 'p1'")), ("c2", "2", "SQL", ["User"]))
    same(usage.connections_of_principal(held.where("principal_id IS NULL")))
    same(usage.connections_of_principal(held.limit(0)))


def test_owners(held, names):
    same(usage.connections_without_owner(held), ("c3", 1), ("c4", 1), ("c5", 0))
    same(usage.connection_owner_names(held, held, names), ("c1", ["p1"], ["Ann"], 1), ("c2", ["p1"], ["Ann"], 1),
         ("c3", [], [], 0), ("c4", [], [], 0), ("c5", [], [], 0))


def test_settings_summary_tells_nulls_from_totals(spark):
    listed = spark.createDataFrame(
        [("a", "SQL", "Basic", "Encrypted", None), ("b", "SQL", "Basic", "Encrypted", None), ("c", "Web", None, None, None),
         ("c", "Web", None, None, None)],
        "connection_id string, connection_type string, credential_type string, connection_encryption string, privacy_level string")
    same(usage.connection_settings_summary(listed), ("detail", "SQL", "Basic", "Encrypted", None, 2),
         ("detail", "Web", None, None, None, 1), ("type", "SQL", None, None, None, 2), ("type", "Web", None, None, None, 1),
         ("total", None, None, None, None, 3))


def test_weakly_protected_connections(spark, held):
    listed = spark.createDataFrame(
        [("c1", "one", "SQL", "Cloud", "Encrypted", "Basic", False), ("c2", "two", "SQL", "Cloud", None, "Anonymous", True),
         ("c9", "nine", "Web", "Cloud", "Encrypted", None, True)],
        "connection_id string, connection_name string, connection_type string, connectivity_type string, "
        "connection_encryption string, credential_type string, skip_test_connection boolean")
    same(usage.weakly_protected_connections(listed, held),
         ("c2", "two", "SQL", "Cloud", ["not_encrypted", "anonymous_credentials", "test_skipped"], 1, 1),
         ("c9", "nine", "Web", "Cloud", ["test_skipped"], 0, 0))


def test_repeated_listing_rows(spark):
    def listed(connection, name, day):
        return {"connection_id": connection, "connection_name": name, "listed_at": day}

    listing = spark.createDataFrame([listed("c1", "x", DAY1), listed("c1", "x", DAY1), listed("c1", "y", DAY2), listed("c2", "x", DAY1)],
                                    schemas.CONNECTION_LISTING)
    same(export_quality.repeated_listing_rows(listing), ("c1", 3, 2, DAY1, DAY2))


def test_refetched_assignments(spark):
    fetched = spark.createDataFrame(
        [("c1", "a1", "p", "User", "Owner", 1, DAY1), ("c1", "a1", "p", "User", "User", 2, DAY2), ("c1", "a2", "p", "User", "User", 2, DAY2),
         ("c1", "a3", None, "User", "User", 3, DAY1), ("c1", "a3", None, "User", "User", 3, DAY1)],
        "connection_id string, connection_role_assignment_id string, principal_id string, principal_type string, role string, "
        "fetch_seq long, fetched_at timestamp")
    same(export_quality.assignment_refetches(fetched), ("c1", "a1", 2, 2, DAY1, DAY2, True), ("c1", "a3", 2, 1, DAY1, DAY1, False))


def test_collector_overlap(spark):
    ids = "connection_id string, connection_role_assignment_id string"
    flat = spark.createDataFrame([("c1", "a1"), ("c1", "a2"), ("c2", "a3"), (None, "a9")], ids)
    paged = spark.createDataFrame([("c1", "a1"), ("c1", "a4"), ("c3", "a5"), (None, "a9")], ids)
    same(export_quality.assignment_export_overlap(flat, paged), ("c1", 2, 2, 1, 1))


def test_directory_names_and_cache(spark):
    directory = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), ("b", None)], "id string, display_name string")
    same(principals.directory_name_conflicts(directory), ("a", 2, ["x", "y"]))
    columns = "principal_id string, principal_name string"
    fresh = spark.createDataFrame([("a", "new"), ("b", "same"), ("c", None)], columns)
    cache = spark.createDataFrame([("a", "old"), ("b", "same"), ("d", "z")], columns)
    same(principals.stale_principal_cache(fresh, cache), ("a", "new", "old", 1, "renamed"), ("b", "same", "same", 1, "current"),
         ("c", None, None, 0, "not_cached"), ("d", None, "z", 1, "unused"))


def test_change_rows(spark):
    specs = spark.createDataFrame([("s1", "{}")], "spec_id string, payload string")
    same(changes.pipeline_changes(specs), ("s1", "create_pipeline", "deploymentPipelines", "{}"))
    grants = spark.createDataFrame([("g1", "p", '{"a":1}'), ("g2", None, "{}")], "grant_id string, pipeline_id string, payload string")
    same(changes.grant_changes(grants), ("g1", "grant_role", "deploymentPipelines/p/roleAssignments", '{"a":1}'))
    bound = spark.createDataFrame([("p", 0, "s", "w", "bound"), ("p", 1, None, "w", "no_stage")],
                                  "pipeline_id string, stage_order int, stage_id string, workspace_id string, status string")
    same(changes.binding_changes(bound), ("p", 0, "s", "w", "bind_workspace", "deploymentPipelines/p/stages/s/assignWorkspace",
                                          '{"workspaceId":"w"}'))


@pytest.fixture(scope="module")
def created(spark):
    """Made-up responses: one delivered twice, one without stages, one without an id."""
    first = ('{"id":"p1","displayName":"Sales","description":"d","stages":[{"id":"s1","displayName":"Dev","isPublic":false},'
             '{"id":"s2","displayName":"Prod","description":"live","isPublic":true}]}')
    return spark.createDataFrame([(first,), (first,), ('{"id":"p2","displayName":"Sales "}',), ('{"displayName":"lost","stages":[]}',)],
                                 "response string")


@pytest.fixture(scope="module")
def grants(spark):
    return spark.createDataFrame(
        [("g1", "p1", True, "u", "User", DAY1), ("g2", "p1", True, "u", "User", DAY2), ("g3", "p1", True, "u", "Group", DAY1),
         ("g4", "p2", False, None, None, DAY1), ("g5", "p9", True, "v", "User", DAY2), ("g6", None, True, "v", "User", DAY1)],
        "grant_id string, pipeline_id string, is_valid boolean, grant_principal_id string, grant_principal_type string, "
        "submitted_at timestamp")


def test_created_deployments_and_their_stages(created):
    same(deployments.scan_created_deployments(created), ("p1", "Sales", "d", 2), ("p2", "Sales ", None, None), (None, "lost", None, 0))
    stages = deployments.flatten_stages(created)
    expected = [("p1", "Sales", 0, "s1", "Dev", None, False), ("p1", "Sales", 1, "s2", "Prod", "live", True)]
    same(stages, *expected)
    same(deployments.stage_at(created, 1), ("p1", "s2"), ("p2", None), (None, None))
    same(deployments.stages_of_pipeline(stages, "Sales"), *expected)
    same(deployments.stages_of_pipeline(stages), *expected)
    same(deployments.stages_of_pipeline(stages, "sales"))


def test_grants_of_deployments(created, grants):
    same(deployments.distinct_valid_grants(grants), ("p1", "u", "User", "g1", 2), ("p1", "u", "Group", "g3", 1), ("p9", "v", "User", "g5", 1))
    same(deployments.deployments_without_grants(created, grants), ("p2", "Sales ", 1), (None, "lost", 0))
    same(deployments.grants_for_unknown_deployments(grants, created), ("g5", "p9", DAY2))
    same(deployments.deployment_admin_coverage(created, grants), ("p1", "Sales", 2, 1, 1, 0, False), ("p2", "Sales ", 0, 0, 0, 0, False))


def test_binding_conflicts(spark):
    requests = spark.createDataFrame([("p", 0, "w"), ("p", 0, "v"), ("p", 0, "w"), ("p", 1, "w"), ("p", 1, None)],
                                     "pipeline_id string, stage_order int, workspace_id string")
    same(deployments.binding_conflicts(requests), ("p", 0, ["v", "w"], 3))

"""Small hand-built inputs for the inventory, principal, report, audit and binding operators."""

import datetime as dt

import pytest

from tenantlens import schemas
from tenantlens.functions.columns import EXPORT_HEADERS, conform_schema, rename_columns, tag_parent
from tenantlens.operators import audit, deployments, inventory as inv, principals as pr, report, usage
from tenantlens.operators.inventory import ASSIGNED

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
# Collected timestamps come back naive, in the session time zone (UTC).
TN = T0.replace(tzinfo=None)


def listing_row(cid, name="n", path="host/db", ctype="SQL", gateway=None, at=T0, conn="ShareableCloud"):
    return (cid, name, gateway, conn, path, ctype, "Private", "OAuth2", "None", "Encrypted", False, at)


def listing(spark, rows):
    return spark.createDataFrame(rows, schemas.CONNECTION_LISTING)


def flat(spark, rows):
    """rows: (assignment id, principal, type, role, connection, seq)."""
    return spark.createDataFrame([(*r, T0) for r in rows], schemas.ASSIGNMENT_ROWS)


def pages(spark, rows):
    return spark.createDataFrame(rows, schemas.ASSIGNMENT_PAGES)


def empty_pages(spark):
    return pages(spark, [])


def test_empty_listing_gives_typed_empty_inventory(spark):
    df = inv.build_inventory(listing(spark, []), flat(spark, []), inv.scan_role_assignment_pages(empty_pages(spark)))
    assert df.columns == [f.name for f in schemas.INVENTORY.fields]
    assert df.count() == 0


def test_empty_and_null_page_arrays_give_no_rows(spark):
    p = pages(spark, [("c1", 1, T0, []), ("c2", 2, T0, None), ("c3", 3, T0, [None]),
                      ("c4", 4, T0, [("a", None, "User", None)])])
    got = [tuple(r) for r in inv.scan_role_assignment_pages(p).collect()]
    assert got == [("c4", "a", None, "User", None, 4, TN)]


def test_union_aligns_by_name_and_keeps_repeats(spark):
    f = flat(spark, [("a", "p", "User", "Owner", "c1", 1), ("a", "p", "User", "Owner", "c1", 1)])
    p = inv.scan_role_assignment_pages(pages(spark, [("c1", 7, T0, [("b", "q", "Group", "User")])]))
    u = inv.union_assignment_exports(f, p)
    rows = sorted([tuple(r) for r in u.collect()], key=str)
    assert len(rows) == 3
    assert ("c1", "b", "q", "Group", "User", None, 7, TN) in rows
    assert rows.count(("c1", "a", "p", "User", "Owner", 1, None, TN)) == 2


def test_rename_ignores_absent_and_passes_unmapped(spark):
    df = spark.createDataFrame([("x", 1)], "`Principal Id` string, other int")
    out = rename_columns(df)
    assert out.columns == ["principal_id", "other"]


def test_rename_collision_fails_before_any_job(spark):
    df = spark.createDataFrame([("x", "y")], "`Principal Id` string, principal_id string")
    before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    with pytest.raises(ValueError):
        rename_columns(df)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup() == before


def test_export_headers_cover_fifteen_columns():
    assert list(EXPORT_HEADERS.values()) == [f.name for f in schemas.INVENTORY.fields]


def test_conform_schema_casts_and_fills(spark):
    df = spark.createDataFrame([("c1", "true")], "connection_id string, skip_test_connection string")
    out = conform_schema(df, schemas.INVENTORY)
    assert out.schema == schemas.INVENTORY
    row = out.first()
    assert row.skip_test_connection is True and row.principal_id is None


def test_tag_parent_replaces_column(spark):
    df = spark.createDataFrame([("old", 1)], "connection_id string, x int")
    assert [r.connection_id for r in tag_parent(df, "connection_id", "c9").collect()] == ["c9"]


def test_inventory_keeps_unassigned_drops_orphans_and_null_ids(spark):
    lst = listing(spark, [listing_row("c1"), listing_row("c2"), listing_row(None)])
    f = flat(spark, [("a1", "p1", "User", "Owner", "c1", 1),
                     ("a2", "p2", "User", "User", "c-unknown", 2),
                     ("a3", "p3", "User", "User", None, 3)])
    out = inv.inventory_with_marker(lst, f, inv.scan_role_assignment_pages(empty_pages(spark)))
    rows = {(r.connection_id, r.principal_id, r[ASSIGNED]) for r in out.collect()}
    assert rows == {("c1", "p1", True), ("c2", None, False), (None, None, False)}


def test_latest_listing_keeps_latest_and_ties(spark):
    later = T0 + dt.timedelta(hours=1)
    lst = listing(spark, [listing_row("c1", "old"), listing_row("c1", "new", at=later),
                          listing_row("c1", "new", at=later), listing_row("c1", "other", at=later),
                          listing_row("c2")])
    got = sorted((r.connection_id, r.connection_name) for r in inv.latest_listing(lst).collect())
    assert got == [("c1", "new"), ("c1", "other"), ("c2", "n")]


def test_first_seen_order(spark):
    f = flat(spark, [("a", "b", "User", "User", "c", 1), ("a", None, "User", "User", "c", 2),
                     ("a", "a", "User", "User", "c", 3), ("a", "b", "User", "User", "c", 4)])
    got = sorted(pr.distinct_first_seen(f, "principal_id", "fetch_seq").collect(), key=lambda r: r.first_seq)
    assert [(r.principal_id, r.first_seq, r.n_rows) for r in got] == [("b", 1, 2), (None, 2, 1), ("a", 3, 1)]


def directory(spark, rows):
    return spark.createDataFrame([(*r, "user", T0) for r in rows], schemas.DIRECTORY_OBJECTS)


def test_resolve_names(spark):
    inv_df = spark.createDataFrame(
        [("c1", "p1"), ("c1", "p2"), ("c2", "p2"), ("c2", None), ("c3", ""), ("c3", "P1")],
        "connection_id string, principal_id string")
    d = directory(spark, [("p1", "Zed"), ("p1", "Amy"), ("p1", None), ("", "Empty"), ("p9", "Gone")])
    got = {r.principal_id: r.principal_name for r in pr.resolve_principal_names(inv_df, d).collect()}
    assert got == {"p1": "Amy", "p2": None, "": "Empty", "P1": None}


def test_access_report_with_stale_principals(spark):
    inv_df = spark.createDataFrame(
        [("c1", "p1", "User", "Owner"), ("c1", "p2", "User", "User"), ("c2", None, None, None)],
        "connection_id string, principal_id string, principal_type string, role string")
    for c in ["connection_name", "gateway_id", "connectivity_type", "connection_path", "connection_type"]:
        inv_df = inv_df.withColumn(c, inv_df.connection_id)
    principals = spark.createDataFrame([("p1", "One"), ("p1", "Uno")], "principal_id string, principal_name string")
    rows = report.access_report(inv_df, principals).collect()
    assert len(rows) == 4
    stale = [r for r in rows if r.role == "User"][0]
    assert stale.principal_id is None and stale.principal_name is None and stale.principal_type == "User"


def test_duplicates_null_gateways_match_null_paths_do_not(spark):
    inv_df = spark.createDataFrame(
        [("c1", "SQL", "h/db", "Cloud", None), ("c2", "SQL", "h/db", "Cloud", None),
         ("c3", "SQL", None, "Cloud", None), ("c4", "SQL", None, "Cloud", None),
         ("c5", "SQL", "h/db ", "Cloud", None)],
        "connection_id string, connection_type string, connection_path string, "
        "connectivity_type string, gateway_id string")
    got = [tuple(r) for r in audit.duplicate_connections(inv_df).collect()]
    assert got == [("SQL", "h/db", "Cloud", None, 2)]


def test_access_mismatch_findings(spark):
    cols = ("connection_id string, connection_type string, connection_path string, connectivity_type string, "
            "gateway_id string, principal_id string, role string")
    base = ("SQL", "h/db", "Cloud", None)
    rows = [("c1", *base, "same", "Owner"), ("c2", *base, "same", "Owner"),
            ("c1", *base, "partial", "User"),
            ("c1", *base, "mixed", "Owner"), ("c2", *base, "mixed", "User"),
            ("c1", *base, "nulls", None), ("c2", *base, "nulls", "User"),
            ("c1", *base, None, None)]
    inventory = spark.createDataFrame(rows, cols)
    got = {(r.principal_id, r.finding, r.n_with_access)
           for r in audit.access_mismatches(inventory, inventory).collect()}
    assert got == {("partial", "partial_access", 1), ("mixed", "role_mismatch", 2), ("nulls", "role_mismatch", 2)}


def test_near_duplicates_group_spellings(spark):
    cols = "connection_id string, connection_type string, connectivity_type string, gateway_id string, connection_path string"
    rows = [("c1", "Web", "Cloud", None, "https://h.example/api"),
            ("c2", "Web", "Cloud", None, "HTTPS://H.EXAMPLE/API/ "),
            ("c3", "Web", "Cloud", None, "https://h.example:443/api"),
            ("c4", "Web", "Cloud", None, "https://other.example/api"),
            ("c5", "Web", "Cloud", "g1", "https://h.example/api"),
            ("c6", "Web", "Cloud", None, "https://h.example/api")]
    out = audit.near_duplicate_connections(spark.createDataFrame(rows, cols)).collect()
    assert {r.connection_path for r in out} == {"https://h.example/api", "HTTPS://H.EXAMPLE/API/ ",
                                                 "https://h.example:443/api"}
    assert {r.group_connections for r in out} == {4}
    assert {r.n_spellings for r in out} == {3}


def stages_df(spark, rows):
    return spark.createDataFrame(rows, "pipeline_id string, stage_order int, stage_id string")


def bindings_df(spark, rows):
    return spark.createDataFrame([(*r, T0) for r in rows], schemas.WORKSPACE_BINDINGS)


def test_bind_two_stages_three_bindings(spark):
    s = stages_df(spark, [("p", 0, "s0"), ("p", 1, "s1")])
    b = bindings_df(spark, [("p", 0, "w0"), ("p", 1, "w1"), ("p", 2, "w2"), ("p", 2, "w2"), ("p", 1, None)])
    got = sorted((r.stage_order, r.stage_id, r.workspace_id, r.status)
                 for r in deployments.bind_workspaces(s, b).collect())
    assert got == [(0, "s0", "w0", "bound"), (1, "s1", "w1", "bound"), (2, None, "w2", "no_stage")]


def test_bind_four_stages_three_bindings_and_conflict(spark):
    s = stages_df(spark, [("p", i, f"s{i}") for i in range(4)])
    b = bindings_df(spark, [("p", 0, "w0"), ("p", 1, "w1"), ("p", 2, "w2"), ("p", 0, "w9")])
    bound = deployments.bind_workspaces(s, b)
    got = sorted((r.stage_order, r.workspace_id, r.status) for r in bound.collect())
    assert got == [(0, "w0", "bound"), (0, "w9", "bound"), (1, "w1", "bound"), (2, "w2", "bound"),
                   (3, None, "no_workspace")]
    status = deployments.deployment_binding_status(bound).first()
    assert (status.n_stages, status.n_bound_stages, status.n_no_stage, status.n_conflicts, status.complete) == (
        4, 3, 0, 1, False)


def test_stage_at_out_of_range_is_null(spark):
    created = spark.createDataFrame(
        [('{"id":"p1","stages":[{"id":"a"},{"id":"b"},{"id":"c"}]}', T0),
         ('{"id":"p2","stages":[{"id":"a"}]}', T0), ('{"id":"p3"}', T0)], schemas.CREATED_PIPELINES)
    got = dict((r.pipeline_id, r.stage_id) for r in deployments.stage_at(created, 2).collect())
    assert got == {"p1": "c", "p2": None, "p3": None}


def test_owner_names_and_no_owner(spark):
    inv_df = spark.createDataFrame(
        [("c1", "b", "Owner"), ("c1", "a", "Owner"), ("c1", "a", "Owner"), ("c1", "z", "User"),
         ("c2", "x", "User"), ("c3", None, None)],
        "connection_id string, principal_id string, role string")
    principals = spark.createDataFrame([("a", "Ann"), ("b", None)], "principal_id string, principal_name string")
    got = {r.connection_id: (r.owner_ids, r.owner_names, r.n_owners)
           for r in usage.connection_owner_names(inv_df, inv_df, principals).collect()}
    assert got == {"c1": (["a", "b"], ["Ann"], 2), "c2": ([], [], 0), "c3": ([], [], 0)}


def test_keys_helpers_keep_repeats_and_empty_strings(spark):
    from tenantlens.functions.columns import drop_null_keys, project_keys
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("", 4)], "principal_id string, n int")
    keys = [r.principal_id for r in project_keys(df, "principal_id").collect()]
    assert sorted(k if k is not None else "<null>" for k in keys) == ["", "<null>", "a", "a"]
    assert sorted(r.principal_id for r in drop_null_keys(df, "principal_id").collect()) == ["", "a", "a"]


def test_union_all_aligns_many_frames(spark):
    from tenantlens.functions.columns import union_all
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("y", 2)], "s string, n int")
    c = spark.createDataFrame([(3,), (3,)], "n int")
    got = sorted((r.n, r.s) for r in union_all([a, b, c]).collect())
    assert got == [(1, "x"), (2, "y"), (3, None), (3, None)]
    with pytest.raises(ValueError):
        union_all([])


def test_scan_pipelines_reads_declared_schema(spark, tmp_path):
    from tenantlens.sources.exports import scan_pipelines
    path = tmp_path / "created.json"
    path.write_text('{"id":"p1","displayName":"A","description":"d","stages":[{"id":"s","isPublic":true}],'
                    '"extra":1}\n{"id":"p2","displayName":"\\u00e9","description":null}\n')
    got = sorted(tuple(r) for r in scan_pipelines(spark, str(path)).collect())
    assert got == [("p1", "A", "d"), ("p2", "é", None)]


def test_access_changes_with_null_keys(spark):
    cols = "connection_id string, principal_id string, principal_type string, role string"
    older = spark.createDataFrame([("c1", "p1", "User", None), ("c1", "p2", "User", "Owner"),
                                   ("c1", "p2", "User", "Owner"), ("c2", None, None, None)], cols)
    newer = spark.createDataFrame([("c1", "p1", "User", None), ("c1", "p2", "User", "User"),
                                   ("c3", "p3", None, "Owner")], cols)
    got = sorted((tuple(r)) for r in audit.access_changes(older, newer).collect())
    assert got == [("c1", "p2", "User", "Owner", "removed"), ("c1", "p2", "User", "User", "added"),
                   ("c3", "p3", None, "Owner", "added")]


def test_raw_export_headers_round_trip(spark, tmp_path):
    from tenantlens.functions.columns import EXPORT_HEADERS
    from tenantlens.sources.exports import read_raw_export

    raw = {v: k for k, v in EXPORT_HEADERS.items()}
    rows = [("c1", " name ", None, "ShareableCloud", "h/db", "SQL", "Private", "OAuth2", "None",
             "Encrypted", "true"),
            ("c2", "n2", "g1", "OnPremisesGateway", None, "Web", None, "Basic", "None", None, "false")]
    cols = [f.name for f in schemas.CONNECTION_LISTING.fields if f.name != "listed_at"]
    df = spark.createDataFrame(rows, ", ".join(f"`{raw[c]}` string" for c in cols))
    path = str(tmp_path / "listing_csv")
    (df.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))
    got = read_raw_export(spark, path)
    assert got.schema == schemas.CONNECTION_LISTING
    by_id = {r.connection_id: r for r in got.collect()}
    assert by_id["c1"].connection_name == " name " and by_id["c1"].skip_test_connection is True
    assert by_id["c2"].connection_path is None and by_id["c2"].listed_at is None

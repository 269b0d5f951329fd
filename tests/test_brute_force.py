"""Operators against plain-Python statements of their results, on random small inputs."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tenantlens import schemas
from tenantlens.operators import audit
from tenantlens.operators import inventory as inv
from tenantlens.operators.export_quality import late_assignment_arrivals

T0 = dt.datetime(2026, 1, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

ids = st.sampled_from(["c1", "c2", "c3", "C1", "", None])
people = st.sampled_from(["p1", "p2", "P1", "", None])
roles = st.sampled_from(["Owner", "User", None])
hours = st.integers(0, 3)
listing_rows = st.lists(st.tuples(st.sampled_from(["c1", "c2", "c3", "C1", ""]),
                                  st.sampled_from(["a", "b"]), hours,
                                  st.sampled_from(["h/db", "H/DB", None])), max_size=8)
assignment_rows = st.lists(st.tuples(ids, st.sampled_from(["r1", "r2"]), people, roles), max_size=10)


def listing_frame(spark, rows):
    data = [(cid, name, None, "Cloud", path, "SQL", None, None, None, None, None, T0 + dt.timedelta(hours=h))
            for cid, name, h, path in rows]
    return spark.createDataFrame(data, schemas.CONNECTION_LISTING)


def flat_frame(spark, rows):
    data = [(rid, pid, "User", role, cid, i, T0) for i, (cid, rid, pid, role) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.ASSIGNMENT_ROWS)


def brute_inventory(listing, assignments):
    latest = {}
    for cid, name, h, path in listing:
        latest[cid] = max(latest.get(cid, h), h)
    conns = sorted({(cid, name, path) for cid, name, h, path in listing if h == latest[cid]}, key=str)
    tuples = {(cid, rid, pid, role) for cid, rid, pid, role in assignments}
    out = []
    for cid, name, path in conns:
        matches = [t for t in tuples if t[0] is not None and t[0] == cid]
        if matches:
            out += [(cid, name, path, t[1], t[2], t[3]) for t in matches]
        else:
            out.append((cid, name, path, None, None, None))
    return sorted(out, key=str)


@SETTINGS
@given(listing=listing_rows, assignments=assignment_rows)
def test_inventory_matches_brute_force(spark, listing, assignments):
    pages = inv.scan_role_assignment_pages(spark.createDataFrame([], schemas.ASSIGNMENT_PAGES))
    got = inv.build_inventory(listing_frame(spark, listing), flat_frame(spark, assignments), pages)
    rows = sorted(((r.connection_id, r.connection_name, r.connection_path, r.connection_role_assignment_id,
                    r.principal_id, r.role) for r in got.collect()), key=str)
    assert rows == brute_inventory(listing, assignments)


@SETTINGS
@given(events=st.lists(st.tuples(st.integers(0, 40), st.integers(0, 500)), max_size=25),
       per_bucket=st.sampled_from([1, 3, 1000]))
def test_late_arrivals_match_brute_force(spark, events, per_bucket):
    # Equal fetch_seq values are copies of one fetch, so each seq gets one time.
    at = {}
    for seq, minute in events:
        at.setdefault(seq, minute)
    rows = [(f"r{seq}", "p", "User", "User", "c", seq, T0 + dt.timedelta(minutes=at[seq])) for seq, _ in events]
    df = spark.createDataFrame(rows, schemas.ASSIGNMENT_ROWS)
    got = sorted((r.fetch_seq, r.lateness_seconds)
                 for r in late_assignment_arrivals(df, rows_per_bucket=per_bucket).collect())
    want = []
    for seq, _ in events:
        earlier = [at[s] for s, _ in events if s < seq]
        if earlier and at[seq] < max(earlier):
            want.append((seq, (max(earlier) - at[seq]) * 60.0))
    assert got == sorted(want)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["c1", "c2", "c3", "c4"]), people, roles), max_size=14),
       paths=st.fixed_dictionaries({c: st.sampled_from(["x", "y", None]) for c in ["c1", "c2", "c3", "c4"]}))
def test_access_findings_match_brute_force(spark, rows, paths):
    conns = [(c, "SQL", paths[c], "Cloud", None) for c in ["c1", "c2", "c3", "c4"]]
    cols = ("connection_id string, connection_type string, connection_path string, connectivity_type string, "
            "gateway_id string")
    connections = spark.createDataFrame(conns, cols)
    assignments = spark.createDataFrame(rows, "connection_id string, principal_id string, role string")
    got = sorted((r.connection_path, r.principal_id, r.n_connections, r.n_with_access, r.finding)
                 for r in audit.access_mismatches(connections, assignments).collect())
    groups = defaultdict(set)
    for c, _, path, _, _ in conns:
        if path is not None:
            groups[path].add(c)
    role_sets = defaultdict(set)
    for c, p, role in rows:
        if p is not None:
            role_sets[(c, p)].add(role)
    want = []
    for path, members in groups.items():
        if len(members) < 2:
            continue
        for p in {p for c, p, _ in rows if p is not None and c in members}:
            sets = [frozenset(role_sets[(c, p)]) for c in members if (c, p) in role_sets]
            if len(sets) < len(members):
                want.append((path, p, len(members), len(sets), "partial_access"))
            elif len(set(sets)) > 1:
                want.append((path, p, len(members), len(sets), "role_mismatch"))
    assert got == sorted(want)

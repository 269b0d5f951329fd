"""Rule cases for the grant and pipeline-spec validators, and their plan shape."""

import pytest

from tenantlens.operators.validation import duplicate_stage_names, split_valid, validate_grants, validate_specs

# Made-up request documents for the test; many are deliberately broken.
GRANT_CASES = [
    ('{"principal":{"id":"p-1","type":"Group"},"role":"Admin"}', None),
    ('{"principal":{"id":"","type":"User"},"role":"Admin","extra":1}', None),
    ('{"role":"Admin","principal":{"type":"ServicePrincipal","id":"p-2"}}', None),
    ('  {"principal":{"id":"p-3","type":"User"},"role":"Admin"}\n', None),
    ('{"principal":{"id":"\\u00e9","type":"User"},"role":"Admin"}', None),
    ('{oops', "R0"),
    (None, "R0"),
    ("", "R0"),
    ('{"principal":{"id":"p-1","type":"Group"},"role":"Admin"} trailing', "R0"),
    ('{"principal":{"id":"p-1","type":"Group"},"role":"Admin"}]', "R0"),
    ('{"principal":{"id":"p-1","type":"Group"},"role":"Admin"},0]', "R0"),
    ('{"principal":{"id":"p-1","type":"Group"},"role":"Admin"} {}', "R0"),
    ("[]", "R1"),
    ("null", "R1"),
    ('"Admin"', "R1"),
    ('{"Principal":{},"role":7}', "R2"),
    ('{"principal":null}', "R3"),
    ('{"principal":"p-1"}', "R3"),
    ('{"principal":{}}', "R4"),
    ('{"principal":{"id":7}}', "R5"),
    ('{"principal":{"id":null,"type":"User"}}', "R5"),
    ('{"principal":{"id":"p-1"}}', "R6"),
    ('{"principal":{"id":"p-1","type":["User"]}}', "R7"),
    ('{"principal":{"id":"p-1","type":"user"}}', "R8"),
    ('{"principal":{"id":"p-1","type":"User "}}', "R8"),
    ('{"principal":{"id":"p-1","type":"User"}}', "R9"),
    ('{"principal":{"id":"p-1","type":"User"},"role":null}', "R10"),
    ('{"principal":{"id":"p-1","type":"User"},"role":true}', "R10"),
    ('{"principal":{"id":"p-1","type":"User"},"role":"Owner"}', "R11"),
    ('{"principal":{"id":"p-1","type":"User"},"role":"admin"}', "R11"),
]

H = '"displayName":"n","description":"d"'


def stage(name, public="false"):
    return '{"displayName":"%s","description":"","isPublic":%s}' % (name, public)


# Made-up pipeline specs for the test; many are deliberately broken.
SPEC_CASES = [
    ('{%s,"stages":[%s,%s,%s]}' % (H, stage("a"), stage("b"), stage("c", "true")), None, None),
    ('{"displayName":"","description":"","stages":[%s],"extra":1}' % stage("a"), None, None),
    ('{%s,"stages":[%s,%s]}' % (H, stage("a"), stage("A")), None, None),
    ('{%s,"stages":[%s,%s]}' % (H, stage("a"), stage("a ")), None, None),
    ("{oops", "P0", None),
    (None, "P0", None),
    ('{%s,"stages":[%s]} junk' % (H, stage("a")), "P0", None),
    ('"text"', "P1", None),
    ("{}", "P2", None),
    ('{"displayName":7}', "P3", None),
    ("{%s}" % H, "P4", None),
    ('{"displayName":7,"description":7,"stages":7}', "P5", None),
    ('{"displayName":"n","description":null,"stages":[]}', "P6", None),
    ('{%s,"stages":{}}' % H, "P7", None),
    ('{%s,"stages":null}' % H, "P7", None),
    ('{%s,"stages":[]}' % H, "P8", None),
    ('{%s,"stages":[%s,null]}' % (H, stage("a")), "P9", 1),
    ('{%s,"stages":[{}]}' % H, "P10", 0),
    ('{%s,"stages":[{"displayName":7}]}' % H, "P11", 0),
    ('{%s,"stages":[%s,%s,{"displayName":"c","description":""}]}' % (H, stage("a"), stage("a")), "P12", 2),
    ('{%s,"stages":[{"displayName":7,"description":7,"isPublic":7}]}' % H, "P13", 0),
    ('{%s,"stages":[{"displayName":"a","description":null,"isPublic":true}]}' % H, "P14", 0),
    ('{%s,"stages":[{"displayName":"a","description":"","isPublic":1},7]}' % H, "P15", 0),
    ('{%s,"stages":[%s,{"displayName":"b","description":"","isPublic":"true"}]}' % (H, stage("a")), "P15", 1),
    ('{%s,"stages":[%s,%s,%s]}' % (H, stage("a"), stage("b"), stage("a")), "P16", None),
]


@pytest.fixture(scope="module")
def grants(spark):
    rows = [(i, f"pl-{i % 3}" if i % 7 else None, p) for i, (p, _) in enumerate(GRANT_CASES)]
    return spark.createDataFrame(rows, "grant_id long, pipeline_id string, payload string")


@pytest.fixture(scope="module")
def specs(spark):
    rows = [(i, p) for i, (p, _, _) in enumerate(SPEC_CASES)]
    return spark.createDataFrame(rows, "spec_id long, payload string")


def test_grant_rules(grants):
    got = {r.grant_id: (r.is_valid, r.error_rule, r.error_message)
           for r in validate_grants(grants).collect()}
    for i, (payload, rule) in enumerate(GRANT_CASES):
        valid, code, message = got[i]
        assert code == rule, (payload, code, rule)
        assert valid == (rule is None)
        assert (message is None) == (rule is None)


def test_spec_rules(specs):
    got = {r.spec_id: (r.is_valid, r.error_rule, r.error_stage, r.error_message)
           for r in validate_specs(specs).collect()}
    for i, (payload, rule, stage_index) in enumerate(SPEC_CASES):
        valid, code, at, message = got[i]
        assert (code, at) == (rule, stage_index), payload
        assert valid == (rule is None)
        assert (message is None) == (rule is None)


def test_custom_allow_lists(grants):
    checked = validate_grants(grants, types=("User",), roles=("Admin", "Owner"))
    got = {r.grant_id: r.error_rule for r in checked.collect()}
    assert got[0] == "R8"  # a Group principal is refused when only users are allowed
    owner = [i for i, (p, _) in enumerate(GRANT_CASES) if p and '"role":"Owner"' in p][0]
    assert got[owner] is None


def test_split_valid_adds_up(grants):
    checked = validate_grants(grants)
    accepted, rejected = split_valid(checked)
    assert accepted.count() + rejected.count() == grants.count()
    ids = [r.grant_id for r in accepted.select("grant_id").union(rejected.select("grant_id")).collect()]
    assert len(ids) == len(set(ids))
    assert {r.status_code for r in rejected.collect()} == {400}


def test_duplicate_stage_names(spark):
    payloads = [
        (1, '{%s,"stages":[%s,%s,%s,%s]}' % (H, stage("a"), stage("b"), stage("a"), stage("a"))),
        (2, '{"stages":[{"displayName":"x"},{"displayName":"x","isPublic":1},7,null]}'),
        (3, '{"stages":[{"displayName":"X"},{"displayName":"x"},{"displayName":"x "}]}'),
        (4, '{"stages":[{"displayName":"x"},{"displayName":"x"}]} trailing'),
        (5, '[{"displayName":"x"},{"displayName":"x"}]'),
        (6, None),
    ]
    df = spark.createDataFrame(payloads, "spec_id long, payload string")
    got = sorted((r.spec_id, r.stage_name, r.occurrences) for r in duplicate_stage_names(df).collect())
    assert got == [(1, "a", 3), (2, "x", 2)]


def test_validators_stay_in_one_stage_without_python(grants, specs):
    for plan_df in (validate_grants(grants), validate_specs(specs)):
        plan = plan_df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_on_verdicts_do_not_repeat_the_parse(grants, specs):
    for checked in (validate_grants(grants, keep_fields=True), validate_specs(specs)):
        accepted, rejected = split_valid(checked)
        for df in (accepted, rejected):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert plan.count("parseJson") == 2, plan

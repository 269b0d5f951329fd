"""Validators on made-up documents that are broken on purpose, each with the rule it must report."""

import copy
import json
import random

from tenantlens.operators.validation import validate_grants, validate_specs

NOT_TEXT = (None, 0, True, [], {"id": "x"})
NOT_OBJECT = (None, 1, "text", [], False)

#: Rule, path of the value to break, and the values that break it ("drop" removes the key).
GRANT_BREAKS = [
    ("R1", (), NOT_OBJECT), ("R2", ("principal",), "drop"), ("R3", ("principal",), NOT_OBJECT),
    ("R4", ("principal", "id"), "drop"), ("R5", ("principal", "id"), NOT_TEXT),
    ("R6", ("principal", "type"), "drop"), ("R7", ("principal", "type"), NOT_TEXT),
    ("R8", ("principal", "type"), ("user", "Group ", "")), ("R9", ("role",), "drop"),
    ("R10", ("role",), NOT_TEXT), ("R11", ("role",), ("admin", "Member", "")),
]
SPEC_BREAKS = [
    ("P1", (), NOT_OBJECT), ("P2", ("displayName",), "drop"), ("P3", ("description",), "drop"), ("P4", ("stages",), "drop"),
    ("P5", ("displayName",), NOT_TEXT), ("P6", ("description",), NOT_TEXT), ("P7", ("stages",), (None, 1, "text", {})),
    ("P8", ("stages",), ([],)),
]
STAGE_BREAKS = [
    ("P9", (), NOT_OBJECT), ("P10", ("displayName",), "drop"), ("P11", ("description",), "drop"), ("P12", ("isPublic",), "drop"),
    ("P13", ("displayName",), NOT_TEXT), ("P14", ("description",), NOT_TEXT), ("P15", ("isPublic",), (None, 0, 1, "true", [])),
]


def broken(rng, document, path, values):
    """``document`` with the value at ``path`` dropped or replaced."""
    if not path:
        return rng.choice(values)
    document = copy.deepcopy(document)
    holder = document
    for key in path[:-1]:
        holder = holder[key]
    if values == "drop":
        del holder[path[-1]]
    else:
        holder[path[-1]] = rng.choice(values)
    return document


def text(rng, document):
    return json.dumps(document, ensure_ascii=rng.random() < 0.5, indent=2 if rng.random() < 0.2 else None)


def test_grants_report_the_rule_that_was_broken(spark):
    rng = random.Random(11)
    good = {"principal": {"id": "é-1", "type": "Group"}, "role": "Admin", "extra": [1]}
    cases = [(None, "R0"), ("", "R0"), (text(rng, good) + " junk", "R0"), (text(rng, good)[:-1], "R0"), (f" {text(rng, good)}\n", None)]
    cases += [(text(rng, broken(rng, good, path, values)), rule) for rule, path, values in GRANT_BREAKS for _ in range(12)]
    # With two faults the earlier rule is reported.
    cases += [(text(rng, broken(rng, broken(rng, good, late[1], late[2]), early[1], early[2])), early[0])
              for early, late in [(GRANT_BREAKS[3], GRANT_BREAKS[6]), (GRANT_BREAKS[4], GRANT_BREAKS[8]), (GRANT_BREAKS[1], GRANT_BREAKS[10])]]
    rows = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "grant_id long, payload string")
    got = {r.grant_id: r.error_rule for r in validate_grants(rows).collect()}
    assert [(c, got[i]) for i, c in enumerate(cases) if got[i] != c[1]] == []


def test_specs_report_the_rule_and_the_stage_that_were_broken(spark):
    rng = random.Random(12)
    good = {"displayName": "p", "description": "", "stages": [
        {"displayName": n, "description": "d", "isPublic": n == "uat"} for n in ("dev", "Dev", "uat", "名前")]}
    cases = [(None, "P0", None), (text(rng, good) + "]", "P0", None), (text(rng, good), None, None)]
    cases += [(text(rng, broken(rng, good, path, values)), rule, None) for rule, path, values in SPEC_BREAKS for _ in range(10)]
    for rule, path, values in STAGE_BREAKS:
        for at in range(4):
            spec = copy.deepcopy(good)
            spec["stages"][at] = broken(rng, spec["stages"][at], path, values)
            cases.append((text(rng, spec), rule, at))
    repeated = copy.deepcopy(good)
    repeated["stages"][3]["displayName"] = "dev"
    cases.append((text(rng, repeated), "P16", None))
    rows = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "spec_id long, payload string")
    got = {r.spec_id: (r.error_rule, r.error_stage) for r in validate_specs(rows).collect()}
    assert [(c, got[i]) for i, c in enumerate(cases) if got[i] != c[1:]] == []

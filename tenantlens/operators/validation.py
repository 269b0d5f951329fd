"""Bulk validation of deployment-pipeline specs and role grants, kept inside the JVM.

Each request document is checked against ordered rules and only the first failing
rule is reported, with the 0-based stage index for stage rules. Keys and values are
case-sensitive and never trimmed or coerced: ``1`` and ``"true"`` are not booleans,
a key holding JSON null is present but of the wrong type, empty strings are strings,
and extra keys are ignored. Rule codes are stable; messages are for people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.columns import pin_columns
from tenantlens.functions.json import as_array, as_string, field, json_kind, with_single_json_value

# Principal types and roles a deployment-pipeline role grant accepts.
GRANT_TYPES = ("User", "Group", "ServicePrincipal")
GRANT_ROLES = ("Admin",)

GRANT_MESSAGES = {
    "R0": "payload is null or not exactly one JSON value",
    "R1": "the document is not a JSON object",
    "R2": "missing key 'principal'",
    "R3": "'principal' is not an object",
    "R4": "missing key 'principal.id'",
    "R5": "'principal.id' is not a string",
    "R6": "missing key 'principal.type'",
    "R7": "'principal.type' is not a string",
    "R9": "missing key 'role'",
    "R10": "'role' is not a string",
}

SPEC_MESSAGES = {
    "P0": "payload is null or not exactly one JSON value",
    "P1": "the document is not a JSON object",
    "P2": "missing key 'displayName'",
    "P3": "missing key 'description'",
    "P4": "missing key 'stages'",
    "P5": "'displayName' is not a string",
    "P6": "'description' is not a string",
    "P7": "'stages' is not an array",
    "P8": "'stages' is empty",
    "P9": "stage is not an object",
    "P10": "stage lacks 'displayName'",
    "P11": "stage lacks 'description'",
    "P12": "stage lacks 'isPublic'",
    "P13": "stage 'displayName' is not a string",
    "P14": "stage 'description' is not a string",
    "P15": "stage 'isPublic' is not a boolean",
    "P16": "two stages share a displayName",
}


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    """The code of the first rule whose condition holds, else null."""
    rule = F.when(rules[0][1], F.lit(rules[0][0]))
    for code, failed in rules[1:]:
        rule = rule.when(failed, F.lit(code))
    return rule


def _message(rule: Column, messages: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in messages.items() for x in kv])[rule]


def validate_grants(df: DataFrame, column: str = "payload", types=GRANT_TYPES, roles=GRANT_ROLES,
                    keep_fields: bool = False) -> DataFrame:
    """Append ``is_valid, error_rule, error_message`` to every role-grant request.

    Rules, first failure wins: R0 null or not exactly one JSON value; R1 root not an
    object; R2/R3 ``principal`` absent / not an object; R4/R5 ``principal.id`` absent /
    not a string; R6/R7 ``principal.type`` absent / not a string; R8 type not in
    ``types``; R9/R10 ``role`` absent / not a string; R11 role not in ``roles``.
    With ``keep_fields`` the principal id and type of valid grants are kept as
    ``grant_principal_id`` and ``grant_principal_type``.
    """
    parsed = with_single_json_value(df, column, "_root")
    parts = parsed.withColumns({"_principal": field(F.col("_root"), "principal"),
                                "_role": field(F.col("_root"), "role")})
    parts = parts.withColumns({"_pid": field(F.col("_principal"), "id"),
                               "_ptype": field(F.col("_principal"), "type")})
    root, principal, pid, ptype, role = (F.col(c) for c in ("_root", "_principal", "_pid", "_ptype", "_role"))
    rules = [
        ("R0", root.isNull()),
        ("R1", json_kind(root) != "OBJECT"),
        ("R2", principal.isNull()),
        ("R3", json_kind(principal) != "OBJECT"),
        ("R4", pid.isNull()),
        ("R5", json_kind(pid) != "STRING"),
        ("R6", ptype.isNull()),
        ("R7", json_kind(ptype) != "STRING"),
        ("R8", ~as_string(ptype).isin(*types)),
        ("R9", role.isNull()),
        ("R10", json_kind(role) != "STRING"),
        ("R11", ~as_string(role).isin(*roles)),
    ]
    messages = dict(GRANT_MESSAGES)
    messages["R8"] = f"'principal.type' is not one of {', '.join(types)}"
    messages["R11"] = f"'role' is not one of {', '.join(roles)}"
    checked = parts.withColumn("_rule", _first_failure(rules))
    rule = F.col("_rule")
    outputs = {
        "is_valid": rule.isNull(),
        "error_rule": rule,
        "error_message": _message(rule, messages),
    }
    if keep_fields:
        outputs["grant_principal_id"] = F.when(rule.isNull(), as_string(pid))
        outputs["grant_principal_type"] = F.when(rule.isNull(), as_string(ptype))
    checked = pin_columns(checked, outputs)
    return checked.drop("_root", "_principal", "_role", "_pid", "_ptype", "_rule")


def _stage_failure(stage: Column, index: Column) -> Column:
    name = field(stage, "displayName")
    desc = field(stage, "description")
    public = field(stage, "isPublic")
    rule = (F.when(json_kind(stage) != "OBJECT", "P9")
            .when(name.isNull(), "P10")
            .when(desc.isNull(), "P11")
            .when(public.isNull(), "P12")
            .when(json_kind(name) != "STRING", "P13")
            .when(json_kind(desc) != "STRING", "P14")
            .when(json_kind(public) != "BOOLEAN", "P15"))
    return F.struct(rule.alias("rule"), index.alias("stage"))


def validate_specs(df: DataFrame, column: str = "payload") -> DataFrame:
    """Append ``is_valid, error_rule, error_stage, error_message`` to every pipeline spec.

    Rules, first failure wins: P0 null or not exactly one JSON value; P1 root not an
    object; P2-P4 ``displayName``, ``description``, ``stages`` absent; P5/P6 name or
    description not a string; P7 stages not an array; P8 stages empty; then stage by
    stage, earliest bad stage first: P9 not an object, P10-P12 a key absent, P13-P15 a
    key of the wrong type; once every stage passes, P16 two stages share a name.
    """
    parsed = with_single_json_value(df, column, "_root")
    parts = parsed.withColumns({"_name": field(F.col("_root"), "displayName"),
                                "_desc": field(F.col("_root"), "description"),
                                "_stages_v": field(F.col("_root"), "stages")})
    parts = parts.withColumn("_stages", as_array(F.col("_stages_v")))
    stages = F.col("_stages")
    failures = F.filter(F.transform(stages, _stage_failure), lambda s: s["rule"].isNotNull())
    parts = parts.withColumn("_bad_stage", F.get(failures, 0))
    names = F.transform(stages, lambda s: as_string(field(s, "displayName")))
    root, name, desc, stages_v, bad = (F.col(c) for c in ("_root", "_name", "_desc", "_stages_v", "_bad_stage"))
    rules = [
        ("P0", root.isNull()),
        ("P1", json_kind(root) != "OBJECT"),
        ("P2", name.isNull()),
        ("P3", desc.isNull()),
        ("P4", stages_v.isNull()),
        ("P5", json_kind(name) != "STRING"),
        ("P6", json_kind(desc) != "STRING"),
        ("P7", stages.isNull()),
        ("P8", F.size(stages) == 0),
        ("stage", bad.isNotNull()),
        ("P16", F.size(names) != F.size(F.array_distinct(names))),
    ]
    checked = parts.withColumn("_rule", _first_failure(rules))
    stage_rule = F.col("_rule") == "stage"
    error_rule = F.when(stage_rule, bad["rule"]).otherwise(F.col("_rule"))
    error_stage = F.when(stage_rule, bad["stage"]).cast("int")
    text = _message(error_rule, SPEC_MESSAGES)
    checked = pin_columns(checked, {
        "is_valid": F.col("_rule").isNull(),
        "error_rule": error_rule,
        "error_stage": error_stage,
        "error_message": F.when(error_stage.isNotNull(), F.concat(
            F.lit("stage "), error_stage.cast("string"), F.lit(": "), text)).otherwise(text),
    })
    return checked.drop("_root", "_name", "_desc", "_stages_v", "_stages", "_bad_stage", "_rule")


def duplicate_stage_names(df: DataFrame, key: str = "spec_id", column: str = "payload") -> DataFrame:
    """Stage names occurring in two or more stages of one request.

    Only requests that are one JSON object with a ``stages`` array count, and only
    stages that are objects with a string ``displayName``; other rule violations do not
    matter here.
    """
    parsed = with_single_json_value(df.select(key, column), column, "_root")
    stages = as_array(field(F.col("_root"), "stages"))

    def stage_name(s: Column) -> Column:
        n = field(s, "displayName")
        return F.when((json_kind(s) == "OBJECT") & (json_kind(n) == "STRING"), as_string(n))

    names = F.filter(F.transform(stages, stage_name), lambda n: n.isNotNull())
    return (parsed.where(json_kind(F.col("_root")) == "OBJECT")
            .select(key, F.explode(names).alias("stage_name"))
            .groupBy(key, "stage_name")
            .agg(F.count(F.lit(1)).cast("int").alias("occurrences"))
            .where(F.col("occurrences") >= 2))


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected requests; rejected ones keep their errors and gain status 400."""
    accepted = checked.where(F.col("is_valid"))
    rejected = checked.where(~F.col("is_valid")).withColumn("status_code", F.lit(400))
    return accepted, rejected


def rule_counts(checked: DataFrame, kind: str) -> DataFrame:
    """Requests per validation outcome (error_rule null for valid ones) for one request kind."""
    return (checked.groupBy("error_rule").agg(F.count(F.lit(1)).alias("n_requests"))
            .select(F.lit(kind).alias("kind"), "error_rule", "n_requests"))


def submitter_request_quality(checked_specs: DataFrame) -> DataFrame:
    """Per submitter: requests sent, how many passed and failed, and the latest submission."""
    return (checked_specs.groupBy("submitted_by")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_if(F.col("is_valid")).alias("n_valid"),
                 F.count_if(~F.col("is_valid")).alias("n_invalid"),
                 F.max("submitted_at").alias("last_submitted_at")))

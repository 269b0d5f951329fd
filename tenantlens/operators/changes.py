"""Change tables: the requests the deployment service would receive, as rows.

Each change is ``action, target, body``. Nothing is sent; the tables are what an
operator reviews and what a sender would replay. Bodies of creates and grants are the
request text exactly as stored, so extra keys, key order and white space survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pipeline_changes(accepted_specs: DataFrame) -> DataFrame:
    """One create change per accepted pipeline spec."""
    return accepted_specs.select(
        "spec_id",
        F.lit("create_pipeline").alias("action"),
        F.lit("deploymentPipelines").alias("target"),
        F.col("payload").alias("body"),
    )


def grant_changes(accepted_grants: DataFrame) -> DataFrame:
    """One grant change per accepted grant with a target pipeline."""
    return (accepted_grants.where(F.col("pipeline_id").isNotNull())
            .select("grant_id",
                    F.lit("grant_role").alias("action"),
                    F.concat(F.lit("deploymentPipelines/"), F.col("pipeline_id"),
                             F.lit("/roleAssignments")).alias("target"),
                    F.col("payload").alias("body")))


def grant_quarantine(checked_grants: DataFrame) -> DataFrame:
    """Rejected grants: invalid ones with their rule, valid ones without target as no_target."""
    rule = F.when(~F.col("is_valid"), F.col("error_rule")).otherwise(F.lit("no_target"))
    return (checked_grants.where(~F.col("is_valid") | F.col("pipeline_id").isNull())
            .select("grant_id", "pipeline_id", "payload", rule.alias("error_rule"),
                    F.lit(400).alias("status_code")))


def spec_quarantine(checked_specs: DataFrame) -> DataFrame:
    """Rejected pipeline specs with their first failing rule and stage."""
    return (checked_specs.where(~F.col("is_valid"))
            .select("spec_id", "submitted_by", "payload", "error_rule", "error_stage",
                    F.lit(400).alias("status_code")))


def binding_changes(bound: DataFrame) -> DataFrame:
    """One bind change per bound (stage, workspace) pair; the body is a JSON object without white space."""
    target = F.concat(F.lit("deploymentPipelines/"), F.col("pipeline_id"), F.lit("/stages/"),
                      F.col("stage_id"), F.lit("/assignWorkspace"))
    return (bound.where(F.col("status") == "bound")
            .select("pipeline_id", "stage_order", "stage_id", "workspace_id",
                    F.lit("bind_workspace").alias("action"), target.alias("target"),
                    F.to_json(F.struct(F.col("workspace_id").alias("workspaceId"))).alias("body")))


def _grants_to_send(checked_grants: DataFrame) -> DataFrame:
    """The grant change of each distinct valid grant: that of its first request."""
    first = (checked_grants.where(F.col("is_valid") & F.col("pipeline_id").isNotNull())
             .groupBy("pipeline_id", "grant_principal_id", "grant_principal_type")
             .agg(F.min("grant_id").alias("grant_id"), F.min_by("payload", "grant_id").alias("payload")))
    return first.select("pipeline_id", "grant_id").join(grant_changes(first), "grant_id")


def _stages_to_bind(bound: DataFrame) -> DataFrame:
    """One row per stage with requested workspaces, and why it can't be bound (null if it can)."""
    stages = (bound.where("status = 'bound'").groupBy("pipeline_id", "stage_order")
              .agg(F.min("stage_id").alias("stage_id"), F.max("stage_id").alias("_last_stage"),
                   F.max(F.col("stage_id").isNull()).alias("_unnamed"),
                   F.min("workspace_id").alias("workspace_id"), F.max("workspace_id").alias("_last_workspace")))
    reason = (F.when(F.col("_unnamed"), "stage_without_id")
              .when(F.col("stage_id") != F.col("_last_stage"), "conflicting_stages")
              .when(F.col("workspace_id") != F.col("_last_workspace"), "conflicting_workspaces"))
    return stages.select("pipeline_id", "stage_order", "stage_id", "workspace_id", reason.alias("reason"))


def deployment_requests(created_ids: DataFrame, checked_grants: DataFrame, bound: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What configuring the created deployments sends, and what is held back.

    Returns (pipeline_id, kind, place, action, target, body), in which grants have kind 0
    and their request id as place and bindings kind 1 and their stage's position; and
    (pipeline_id, grant_id, stage_order, reason). Only one request is sent for each grant
    and stage. ``created_ids`` has the distinct ``pipeline_id`` of the created deployments.
    """
    grants = _grants_to_send(checked_grants)
    stages = _stages_to_bind(bound)
    bindings = binding_changes(stages.where("reason IS NULL").withColumn("status", F.lit("bound")))
    request = ["action", "target", "body"]
    to_send = (grants.join(created_ids, "pipeline_id", "left_semi")
               .select("pipeline_id", F.lit(0).alias("kind"), F.col("grant_id").cast("long").alias("place"), *request)
               .unionByName(bindings.select("pipeline_id", F.lit(1).alias("kind"), F.col("stage_order").cast("long").alias("place"), *request)))
    held_back = (grants.join(created_ids, "pipeline_id", "left_anti").select("pipeline_id", "grant_id", F.lit("deployment_not_created").alias("reason"))
                 .unionByName(stages.where("reason IS NOT NULL").select("pipeline_id", "stage_order", "reason"), allowMissingColumns=True)
                 .unionByName(bound.where("status = 'no_stage'").select("pipeline_id", "stage_order", F.lit("binding_without_stage").alias("reason")),
                              allowMissingColumns=True))
    return to_send, held_back.select("pipeline_id", "grant_id", "stage_order", "reason")

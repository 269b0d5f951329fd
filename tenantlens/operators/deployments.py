"""Created deployment pipelines: their stages, workspace bindings and grant coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.columns import sorted_set
from tenantlens.schemas import CREATED_PIPELINE_DOC


def parse_created(created: DataFrame, column: str = "response") -> DataFrame:
    """Distinct response texts parsed with the declared created-pipeline schema into ``doc``."""
    return (created.select(column).distinct()
            .select(F.from_json(column, CREATED_PIPELINE_DOC).alias("doc")))


def scan_created_deployments(created: DataFrame) -> DataFrame:
    """One row per distinct response: id, name, description and number of stages."""
    doc = parse_created(created)
    return doc.select(
        F.col("doc.id").alias("pipeline_id"),
        F.col("doc.displayName").alias("pipeline_name"),
        F.col("doc.description").alias("description"),
        F.when(F.col("doc.stages").isNotNull(), F.size("doc.stages")).cast("int").alias("n_stages"),
    )


def flatten_stages(created: DataFrame) -> DataFrame:
    """One row per stage of each distinct response, with its 0-based position."""
    doc = parse_created(created)
    return (doc.select(F.col("doc.id").alias("pipeline_id"),
                       F.col("doc.displayName").alias("pipeline_name"),
                       F.posexplode("doc.stages").alias("stage_order", "s"))
            .select("pipeline_id", "pipeline_name",
                    F.col("stage_order").cast("int").alias("stage_order"),
                    F.col("s.id").alias("stage_id"),
                    F.col("s.displayName").alias("stage_name"),
                    F.col("s.description").alias("description"),
                    F.col("s.isPublic").alias("is_public")))


def stage_at(created: DataFrame, position: int) -> DataFrame:
    """Pipeline id and the id of its stage at ``position`` (0-based), null when out of range."""
    doc = parse_created(created)
    return doc.select(F.col("doc.id").alias("pipeline_id"),
                      F.get(F.col("doc.stages"), position).getField("id").alias("stage_id"))


def stages_of_pipeline(stages: DataFrame, name: str | None = None) -> DataFrame:
    """The stages of every pipeline with display name ``name``, compared exactly.

    Without a name, the name of the pipeline with the smallest id is used, found by one
    aggregate rather than on the driver.
    """
    if name is not None:
        return stages.where(F.col("pipeline_name") == F.lit(name))
    chosen = (stages.where(F.col("pipeline_id").isNotNull())
              .agg(F.min_by("pipeline_name", F.struct("pipeline_id", "pipeline_name")).alias("pipeline_name")))
    return stages.join(F.broadcast(chosen), "pipeline_name", "left_semi").select(*stages.columns)


def requested_bindings(bindings: DataFrame) -> DataFrame:
    """Requested workspaces with a workspace id, each (pipeline, stage, workspace) once."""
    return (bindings.where(F.col("workspace_id").isNotNull())
            .select("pipeline_id", "stage_order", "workspace_id").distinct())


def bind_workspaces(stages: DataFrame, bindings: DataFrame) -> DataFrame:
    """Match requested workspaces to stages by pipeline and position.

    ``bound`` for a matching pair, ``no_workspace`` for a stage without a binding and
    ``no_stage`` for a binding without a stage. Any number of stages is accepted.
    """
    s = stages.select("pipeline_id", "stage_order", "stage_id").withColumn("_stage", F.lit(True))
    b = requested_bindings(bindings).withColumn("_binding", F.lit(True))
    joined = s.join(b, ["pipeline_id", "stage_order"], "full")
    status = (F.when(F.col("_stage").isNotNull() & F.col("_binding").isNotNull(), "bound")
              .when(F.col("_stage").isNotNull(), "no_workspace")
              .otherwise("no_stage"))
    return joined.select("pipeline_id", "stage_order", "stage_id", "workspace_id", status.alias("status"))


def binding_conflicts(bindings: DataFrame) -> DataFrame:
    """Stages for which two or more different workspaces were requested."""
    return (bindings.groupBy("pipeline_id", "stage_order")
            .agg(sorted_set("workspace_id").alias("workspace_ids"),
                 F.count(F.lit(1)).alias("n_requests"))
            .where(F.size("workspace_ids") >= 2))


def deployment_binding_status(bound: DataFrame) -> DataFrame:
    """Per pipeline: stages, bound stages, leftover bindings, conflicts, and completeness."""
    per_stage = (bound.groupBy("pipeline_id", "stage_order")
                 .agg(F.max(F.col("stage_id").isNotNull()).alias("_has_stage"),
                      F.count_if(F.col("status") == "bound").alias("_n_bound"),
                      F.count_if(F.col("status") == "no_stage").alias("_n_no_stage")))
    result = (per_stage.groupBy("pipeline_id")
              .agg(F.count_if(F.col("_has_stage")).alias("n_stages"),
                   F.count_if(F.col("_has_stage") & (F.col("_n_bound") >= 1)).alias("n_bound_stages"),
                   F.sum("_n_no_stage").cast("bigint").alias("n_no_stage"),
                   F.count_if(F.col("_has_stage") & (F.col("_n_bound") >= 2)).alias("n_conflicts")))
    complete = ((F.col("n_bound_stages") == F.col("n_stages")) & (F.col("n_no_stage") == 0)
                & (F.col("n_conflicts") == 0))
    return result.withColumn("complete", complete)


def distinct_valid_grants(checked_grants: DataFrame) -> DataFrame:
    """One grant per (pipeline, principal id, principal type) among valid, targeted requests.

    Expects :func:`validate_grants` output with ``keep_fields``. A few pipelines draw
    most requests; the aggregation is partial, so they never gather in one task.
    """
    return (checked_grants.where(F.col("is_valid") & F.col("pipeline_id").isNotNull())
            .groupBy("pipeline_id", F.col("grant_principal_id").alias("principal_id"),
                     F.col("grant_principal_type").alias("principal_type"))
            .agg(F.min("grant_id").alias("first_grant_id"), F.count(F.lit(1)).alias("n_requests")))


def deployments_without_grants(created: DataFrame, checked_grants: DataFrame) -> DataFrame:
    """Created pipelines that no valid grant request targets, with their invalid requests."""
    pipelines = (scan_created_deployments(created)
                 .groupBy("pipeline_id").agg(F.min("pipeline_name").alias("pipeline_name")))
    valid_targets = (checked_grants.where(F.col("is_valid") & F.col("pipeline_id").isNotNull())
                     .select("pipeline_id").distinct())
    invalid = (checked_grants.where(~F.col("is_valid") & F.col("pipeline_id").isNotNull())
               .groupBy("pipeline_id").agg(F.count(F.lit(1)).alias("n_invalid_requests")))
    return (pipelines.join(valid_targets, "pipeline_id", "left_anti")
            .join(invalid, "pipeline_id", "left")
            .select("pipeline_id", "pipeline_name",
                    F.coalesce("n_invalid_requests", F.lit(0)).alias("n_invalid_requests")))


def grants_for_unknown_deployments(checked_grants: DataFrame, created: DataFrame) -> DataFrame:
    """Valid grant requests whose target pipeline was never created."""
    known = scan_created_deployments(created).select("pipeline_id").where(
        F.col("pipeline_id").isNotNull()).distinct()
    return (checked_grants.where(F.col("is_valid") & F.col("pipeline_id").isNotNull())
            .join(known, "pipeline_id", "left_anti")
            .select("grant_id", "pipeline_id", "submitted_at"))


def deployment_admin_coverage(created: DataFrame, checked_grants: DataFrame) -> DataFrame:
    """Per created pipeline: who would administer it, by principal type.

    Counts the distinct (principal id, type) pairs of valid grant requests targeting
    each created pipeline, split by type. ``only_users`` flags pipelines whose
    administrators are all individual users: such access leaves with the person.
    Pipelines without any valid grant show zeros.
    """
    pipelines = (scan_created_deployments(created).where(F.col("pipeline_id").isNotNull())
                 .groupBy("pipeline_id").agg(F.min("pipeline_name").alias("pipeline_name")))
    grants = distinct_valid_grants(checked_grants)
    per_pipeline = (grants.groupBy("pipeline_id")
                    .agg(F.count(F.lit(1)).alias("n_admins"),
                         F.count_if(F.col("principal_type") == "User").alias("n_users"),
                         F.count_if(F.col("principal_type") == "Group").alias("n_groups"),
                         F.count_if(F.col("principal_type") == "ServicePrincipal").alias("n_service_principals")))
    counts = ["n_admins", "n_users", "n_groups", "n_service_principals"]
    joined = pipelines.join(per_pipeline, "pipeline_id", "left")
    return (joined.select("pipeline_id", "pipeline_name",
                          *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
            .withColumn("only_users", (F.col("n_admins") > 0) & (F.col("n_users") == F.col("n_admins"))))


def latest_wanted(checked_specs: DataFrame) -> DataFrame:
    """The latest valid creation request for each display name, with its decoded document as ``wanted``."""
    valid = (checked_specs.where("is_valid").select("spec_id", "submitted_at", "payload")
             .withColumn("wanted", F.from_json("payload", CREATED_PIPELINE_DOC)))
    latest = (valid.groupBy(F.col("wanted.displayName").alias("display_name"))
              .agg(F.max(F.struct("submitted_at", "spec_id")).getField("spec_id").alias("spec_id")))
    return latest.join(valid, "spec_id").select("display_name", "spec_id", "payload", "wanted")


def reconcile_deployments(wanted: DataFrame, created: DataFrame) -> DataFrame:
    """Each wanted deployment against the created ones of its name, and created ones that nobody asked for.

    ``differing_stages`` lists the positions where only one side has a stage, or where name,
    description or visibility differ; absent values equal null.
    """
    existing = parse_created(created).where("doc.id IS NOT NULL").withColumn("_name", F.col("doc.displayName"))
    both = wanted.join(existing, F.col("display_name") == F.col("_name"), "full")
    ours, theirs = (F.coalesce(F.col(c), F.array()) for c in ("wanted.stages", "doc.stages"))

    def differs(i):
        a, b = F.get(ours, i), F.get(theirs, i)
        fields = [~a.getField(f).eqNullSafe(b.getField(f)) for f in ("displayName", "description", "isPublic")]
        return (i >= F.size(ours)) | (i >= F.size(theirs)) | fields[0] | fields[1] | fields[2]

    longest = F.greatest(F.size(ours), F.size(theirs))
    positions = F.when(longest > 0, F.sequence(F.lit(0), longest - 1)).otherwise(F.array().cast("array<int>"))
    paired = F.col("spec_id").isNotNull() & F.col("doc").isNotNull()
    return (both.withColumn("description_differs", F.when(paired, ~F.col("wanted.description").eqNullSafe(F.col("doc.description"))))
            .withColumn("differing_stages", F.when(paired, F.filter(positions, differs)))
            .withColumn("status", F.when(F.col("doc").isNull(), "to_create").when(F.col("spec_id").isNull(), "not_requested")
                        .when(F.col("description_differs") | (F.size("differing_stages") > 0), "differs").otherwise("matches"))
            .select(F.coalesce("display_name", "_name").alias("display_name"), "spec_id", F.col("doc.id").alias("pipeline_id"),
                    "status", "description_differs", "differing_stages"))

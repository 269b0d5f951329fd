"""Jobs over deployment-pipeline requests: validation, quarantine and change tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantlens.operators import changes
from tenantlens.operators import deployments as dep
from tenantlens.operators import validation as val
from tenantlens.operators.numbering import number_within
from tenantlens.plans.common import Exports, store, store_split

STAGE_POSITION = 2


def _checked_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.validate_grants(Exports(spark, tables_dir).table("grant_requests"), keep_fields=True)


def _checked_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.validate_specs(Exports(spark, tables_dir).table("pipeline_requests"))


def validate_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every role-grant request with its verdict and first broken rule."""
    return _checked_grants(spark, tables_dir).select("grant_id", "is_valid", "error_rule", "error_message")


def validate_deployment_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pipeline creation request with its verdict, first broken rule and stage."""
    return _checked_specs(spark, tables_dir).select("spec_id", "is_valid", "error_rule", "error_stage",
                                                    "error_message")


def duplicate_stage_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation requests whose stage list repeats a stage name, and the names repeated."""
    return val.duplicate_stage_names(Exports(spark, tables_dir).table("pipeline_requests"))


def invalid_request_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per validation outcome for grants and specs."""
    return (val.rule_counts(_checked_grants(spark, tables_dir), "grant")
            .unionByName(val.rule_counts(_checked_specs(spark, tables_dir), "spec")))


def submitter_request_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per submitter: creation requests sent, passed and failed, and the latest one."""
    return val.submitter_request_quality(_checked_specs(spark, tables_dir))


def quarantine_rejected_grants(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Write accepted and rejected grant requests to two tables; return the rejected ones."""
    checked = _checked_grants(spark, tables_dir)
    accepted, rejected = val.split_valid(checked)
    _, tables = store_split(checked, {
        "accepted_grants": accepted.select("grant_id", "pipeline_id", "payload", "submitted_at"),
        "rejected_grants": rejected.select("grant_id", "pipeline_id", "payload", "error_rule", "status_code"),
    }, namespace)
    return tables["rejected_grants"]


def quarantine_rejected_specs(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Write accepted and rejected creation requests to two tables; return the rejected ones."""
    checked = _checked_specs(spark, tables_dir)
    accepted, rejected = val.split_valid(checked)
    _, tables = store_split(checked, {
        "accepted_specs": accepted.select("spec_id", "submitted_by", "payload", "submitted_at"),
        "rejected_specs": rejected.select("spec_id", "submitted_by", "payload", "error_rule",
                                          "error_stage", "status_code"),
    }, namespace)
    return tables["rejected_specs"]


def stage_deployment_creates(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Validate creation requests; write create changes and the quarantine; return the changes."""
    checked = _checked_specs(spark, tables_dir)
    accepted, _ = val.split_valid(checked)
    _, tables = store_split(checked, {
        "create_changes": changes.pipeline_changes(accepted),
        "create_quarantine": changes.spec_quarantine(checked),
    }, namespace)
    return tables["create_changes"]


def stage_role_grants(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Validate grant requests; write grant changes and the quarantine; return the changes."""
    checked = _checked_grants(spark, tables_dir)
    accepted, _ = val.split_valid(checked)
    _, tables = store_split(checked, {
        "grant_changes": changes.grant_changes(accepted),
        "grant_quarantine": changes.grant_quarantine(checked),
    }, namespace)
    return tables["grant_changes"]


def scan_created_deployments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service's responses for created pipelines: id, name, description, stage count."""
    return dep.scan_created_deployments(Exports(spark, tables_dir).table("created_pipelines"))


def flatten_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stage of each created pipeline, with its position."""
    return dep.flatten_stages(Exports(spark, tables_dir).table("created_pipelines"))


def stage_at_position(spark: SparkSession, tables_dir: str, position: int = STAGE_POSITION) -> DataFrame:
    """For every created pipeline, the id of its stage at one position (the third by default)."""
    return dep.stage_at(Exports(spark, tables_dir).table("created_pipelines"), position)


def stages_of_named_deployment(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """The stages of the created pipelines with one display name."""
    return dep.stages_of_pipeline(flatten_stages(spark, tables_dir), name)


def _bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = Exports(spark, tables_dir)
    return dep.bind_workspaces(dep.flatten_stages(ex.table("created_pipelines")),
                               ex.table("workspace_bindings"))


def bind_workspaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested workspaces matched to created stages by pipeline and position."""
    return _bound(spark, tables_dir)


def binding_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages for which different workspaces were requested."""
    return dep.binding_conflicts(Exports(spark, tables_dir).table("workspace_bindings"))


def deployment_binding_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per created pipeline: whether every stage got exactly the requested workspaces."""
    return dep.deployment_binding_status(_bound(spark, tables_dir))


def stage_workspace_bindings(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Write bind changes for bound pairs and the unmatched stages and bindings; return the changes."""
    bound = _bound(spark, tables_dir)
    _, tables = store_split(bound, {
        "binding_changes": changes.binding_changes(bound),
        "unmatched_bindings": bound.where("status <> 'bound'"),
    }, namespace)
    return tables["binding_changes"]


def distinct_valid_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated valid grant requests collapsed to one grant per pipeline and principal."""
    return dep.distinct_valid_grants(_checked_grants(spark, tables_dir))


def deployments_without_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Created pipelines that no valid grant request targets."""
    ex = Exports(spark, tables_dir)
    return dep.deployments_without_grants(ex.table("created_pipelines"), _checked_grants(spark, tables_dir))


def grants_for_unknown_deployments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid grant requests whose target pipeline was never created."""
    ex = Exports(spark, tables_dir)
    return dep.grants_for_unknown_deployments(_checked_grants(spark, tables_dir), ex.table("created_pipelines"))


def deployment_admin_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per created pipeline, its prospective administrators by type; user-only ones flagged."""
    ex = Exports(spark, tables_dir)
    return dep.deployment_admin_coverage(ex.table("created_pipelines"), _checked_grants(spark, tables_dir))


def deployment_change_plan(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Write every grant and binding that configures the created deployments, once and in sending order, and what is held back."""
    created = scan_created_deployments(spark, tables_dir)
    known = created.select("pipeline_id").where("pipeline_id IS NOT NULL").distinct()
    to_send, held_back = changes.deployment_requests(known, _checked_grants(spark, tables_dir), _bound(spark, tables_dir))
    ns, _ = store(held_back, namespace, "held_back_requests")
    steps = number_within(to_send, "pipeline_id", ["kind", "place"], "step")
    _, plan = store(steps.select("pipeline_id", "step", "action", "target", "body"), ns, "deployment_change_plan")
    return plan


def reconcile_deployments(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Compare the deployments that valid requests ask for with the created ones; write a create change for each missing one."""
    ns, wanted = store(dep.latest_wanted(_checked_specs(spark, tables_dir)), namespace, "wanted_deployments")
    _, compared = store(dep.reconcile_deployments(wanted, Exports(spark, tables_dir).table("created_pipelines")), ns, "deployment_differences")
    missing = wanted.join(compared.where("status = 'to_create'").select("spec_id"), "spec_id", "left_semi")
    store(changes.pipeline_changes(missing), ns, "create_changes")
    return compared

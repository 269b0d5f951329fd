"""Properties that hold for any input: kept rows, row counts, partition independence."""

from pyspark.sql import functions as F

from tenantlens.operators import principals as pr
from tenantlens.operators import report
from tenantlens.plans import access_jobs, audit_jobs, inventory_jobs
from tenantlens.plans.common import Exports
from tests.compare import norm


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


def test_inventory_keeps_every_listed_connection(spark, odd_dir):
    ex = Exports(spark, odd_dir)
    listed = {r.connection_id for r in ex.listing().select("connection_id").distinct().collect()}
    kept = {r.connection_id for r in ex.inventory().select("connection_id").distinct().collect()}
    assert kept == listed


def test_report_keeps_row_count_with_unique_principals(spark, odd_dir):
    ex = Exports(spark, odd_dir)
    inventory = ex.inventory()
    principals = pr.resolve_principal_names(inventory, ex.table("directory_objects"))
    assert report.access_report(inventory, principals).count() == inventory.count()


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    jobs = [inventory_jobs.build_connection_inventory, access_jobs.principal_access_counts,
            audit_jobs.access_mismatches, inventory_jobs.late_assignment_arrivals,
            access_jobs.connection_settings_summary]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([rows(job(spark, odd_dir)) for job in jobs])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_late_arrivals_with_many_buckets(spark, odd_dir):
    from tenantlens.operators.export_quality import late_assignment_arrivals
    flat = Exports(spark, odd_dir).flat_assignments()
    one = rows(late_assignment_arrivals(flat))
    many = rows(late_assignment_arrivals(flat, rows_per_bucket=97))
    assert one == many and len(one) > 0


def test_quarantine_and_accepted_hold_every_request(spark, odd_dir):
    from tenantlens.sources.catalog import create_namespace
    from tenantlens.plans import deployment_jobs
    ns = create_namespace(spark)
    deployment_jobs.quarantine_rejected_grants(spark, odd_dir, ns)
    ids = [r.grant_id for r in spark.table(f"{ns}.accepted_grants").select("grant_id")
           .union(spark.table(f"{ns}.rejected_grants").select("grant_id")).collect()]
    total = Exports(spark, odd_dir).table("grant_requests").count()
    assert len(ids) == len(set(ids)) == total
    deployment_jobs.stage_role_grants(spark, odd_dir, ns)
    n = spark.table(f"{ns}.grant_changes").count() + spark.table(f"{ns}.grant_quarantine").count()
    assert n == total
    no_target = spark.table(f"{ns}.grant_quarantine").where(F.col("error_rule") == "no_target")
    assert no_target.where(F.col("pipeline_id").isNotNull()).count() == 0


def test_request_jobs_do_not_depend_on_partitioning(spark, odd_dir):
    from tenantlens.plans import deployment_jobs
    jobs = [deployment_jobs.validate_deployment_specs, deployment_jobs.distinct_valid_grants,
            deployment_jobs.bind_workspaces, deployment_jobs.deployment_binding_status,
            deployment_jobs.duplicate_stage_names]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([rows(job(spark, odd_dir)) for job in jobs])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

"""Streaming jobs: any batching, restart from the checkpoint, same final result as batch."""

import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from tenantlens.operators import changes
from tenantlens.operators import validation as val
from tenantlens.operators.inventory import latest_listing
from tenantlens.sources.catalog import create_namespace
from tenantlens.streaming import batch_log, requests, state_tables
from tests.compare import norm


def split_into_files(src, dest_dir, prefix, n_files, seed=7):
    """Shuffle a table's rows and write them as several files named prefix_<i>.parquet."""
    table = pq.read_table(src)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    table = table.take(order)
    size = -(-table.num_rows // n_files)
    paths = []
    for i in range(n_files):
        path = os.path.join(dest_dir, f"{prefix}_{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def staged_source(src, prefix, n_files):
    """A source folder that receives the split files in two waves."""
    stash = tempfile.mkdtemp(prefix="stream-stash-")
    source = tempfile.mkdtemp(prefix="stream-source-")
    files = split_into_files(src, stash, prefix, n_files)
    return source, files


def release(files, source, upto):
    for path in files[:upto]:
        target = os.path.join(source, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


def run(queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


def forget_last_commit(checkpoint):
    """Undo the last commit, as after a stop between the table write and the commit."""
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    checksum = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(checksum):
        os.remove(checksum)


def test_grant_stream_restart_matches_batch(spark, odd_dir):
    source, files = staged_source(f"{odd_dir}/grant_requests.parquet", "grant_requests", 6)
    ns = create_namespace(spark)
    checkpoint = tempfile.mkdtemp(prefix="stream-ckpt-")
    run([requests.start_grant_change_stream(spark, source, ns, checkpoint)])
    assert batch_log.read_log(spark, f"{ns}.grant_changes").count() == 0  # no file has arrived yet
    release(files, source, 3)
    run([requests.start_grant_change_stream(spark, source, ns, checkpoint, max_files_per_trigger=1)])
    forget_last_commit(checkpoint)
    release(files, source, 6)
    run([requests.start_grant_change_stream(spark, source, ns, checkpoint, max_files_per_trigger=2)])
    got = batch_log.read_log(spark, f"{ns}.grant_changes")
    checked = val.validate_grants(spark.read.parquet(f"{odd_dir}/grant_requests.parquet"))
    assert rows(got) == rows(changes.grant_changes(checked.where("is_valid")))
    assert rows(batch_log.read_log(spark, f"{ns}.grant_quarantine")) == rows(changes.grant_quarantine(checked))


def test_create_stream_matches_batch(spark, odd_dir):
    source, files = staged_source(f"{odd_dir}/pipeline_requests.parquet", "pipeline_requests", 4)
    ns = create_namespace(spark)
    release(files, source, 4)
    run([requests.start_create_change_stream(spark, source, ns, tempfile.mkdtemp(prefix="stream-ckpt-"),
                                             max_files_per_trigger=1)])
    checked = val.validate_specs(spark.read.parquet(f"{odd_dir}/pipeline_requests.parquet"))
    want = changes.pipeline_changes(checked.where("is_valid"))
    assert rows(batch_log.read_log(spark, f"{ns}.create_changes")) == rows(want)
    assert rows(batch_log.read_log(spark, f"{ns}.create_quarantine")) == rows(changes.spec_quarantine(checked))


def test_assignment_ingest_replays_a_batch_idempotently(spark, odd_dir):
    source, files = staged_source(f"{odd_dir}/assignment_rows.parquet", "assignment_rows", 5)
    ns = create_namespace(spark)
    checkpoint = tempfile.mkdtemp(prefix="stream-ckpt-")
    release(files, source, 2)
    run([state_tables.start_assignment_ingest(spark, source, ns, checkpoint, max_files_per_trigger=1)])
    forget_last_commit(checkpoint)
    assert state_tables.compact_assignments(spark, ns)
    release(files, source, 5)
    run([state_tables.start_assignment_ingest(spark, source, ns, checkpoint, max_files_per_trigger=2)])
    got = spark.table(f"{ns}.assignments")
    want = spark.sql(f"""
        SELECT connection_id, connection_role_assignment_id, principal_id, principal_type, role,
               count(*) AS n_rows, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
        FROM parquet.`{odd_dir}/assignment_rows.parquet`
        GROUP BY connection_id, connection_role_assignment_id, principal_id, principal_type, role""")
    assert rows(got) == rows(want)


@pytest.mark.parametrize("n_files", [1, 7])
def test_listing_upsert_matches_latest_listing(spark, odd_dir, n_files):
    source, files = staged_source(f"{odd_dir}/connection_listing.parquet", "connection_listing", n_files)
    ns = create_namespace(spark)
    checkpoint = tempfile.mkdtemp(prefix="stream-ckpt-")
    release(files, source, (n_files + 1) // 2)
    run([state_tables.start_listing_upsert(spark, source, ns, checkpoint, max_files_per_trigger=2)])
    assert state_tables.compact_listing(spark, ns)
    release(files, source, n_files)
    run([state_tables.start_listing_upsert(spark, source, ns, checkpoint, max_files_per_trigger=1)])
    want = latest_listing(spark.read.parquet(f"{odd_dir}/connection_listing.parquet"))
    assert rows(spark.table(f"{ns}.connections_current")) == rows(want)


def test_a_job_called_again_goes_on(spark, small_dir):
    from tenantlens.plans import streaming_jobs

    ns, checkpoint = create_namespace(spark), tempfile.mkdtemp(prefix="stream-ckpt-")
    first = rows(streaming_jobs.stream_assignment_ingest(spark, small_dir, ns, checkpoint))
    assert rows(streaming_jobs.stream_assignment_ingest(spark, small_dir, ns, checkpoint)) == first
    assert spark.sql(f"SHOW PARTITIONS {ns}.assignments_batches").count() == 1


def test_stream_jobs_read_folder_shaped_exports(spark, small_dir):
    from tenantlens.plans import deployment_jobs, streaming_jobs

    folder = tempfile.mkdtemp(prefix="exports-")
    for name in ("grant_requests", "pipeline_requests"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    got = rows(streaming_jobs.stream_grant_changes(spark, folder))
    assert got == rows(deployment_jobs.stage_role_grants(spark, small_dir))
    got = rows(streaming_jobs.stream_deployment_create_changes(spark, folder))
    assert got == rows(deployment_jobs.stage_deployment_creates(spark, small_dir))


def test_states_are_merged_as_the_stream_goes_on(spark, odd_dir):
    ns = create_namespace(spark)
    for export, start, view in (("assignment_rows", state_tables.start_assignment_ingest, "assignments"),
                                ("connection_listing", state_tables.start_listing_upsert, "connections_current")):
        source, files = staged_source(f"{odd_dir}/{export}.parquet", export, 5)
        checkpoint = tempfile.mkdtemp(prefix="stream-ckpt-")
        release(files, source, 4)
        run([start(spark, source, ns, checkpoint, max_files_per_trigger=1, merge_every=2)])
        forget_last_commit(checkpoint)  # the batch that was merged last runs again
        release(files, source, 5)
        run([start(spark, source, ns, checkpoint, max_files_per_trigger=1, merge_every=2)])
        unmerged = {f.rsplit("/", 2)[1] for f in spark.table(f"{ns}.{view}").inputFiles() if f"/{view}_batches/" in f}
        assert len(unmerged) == 1
    want = latest_listing(spark.read.parquet(f"{odd_dir}/connection_listing.parquet"))
    assert rows(spark.table(f"{ns}.connections_current")) == rows(want)
    total = spark.table(f"{ns}.assignments").selectExpr("sum(n_rows)").first()[0]
    assert total == spark.read.parquet(f"{odd_dir}/assignment_rows.parquet").count()

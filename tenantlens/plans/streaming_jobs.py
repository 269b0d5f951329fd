"""The streaming jobs run over the exports until every available row is processed.

Given a namespace and a checkpoint folder, a job goes on where its last run with them
stopped. Without them it starts afresh in places of its own under the shared folder. The
exports folder is the stream source, filtered to the one table the job ingests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tenantlens.sources.catalog import create_namespace, run_folder
from tenantlens.sources.exports import export_path
from tenantlens.streaming import batch_log, requests, state_tables


def _stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file-name filter that stream one export.

    An export stored as a folder of part files is streamed whole; one stored as a
    single file is streamed from its parent folder, filtered to its name (a file
    stream reads folders only).
    """
    path = export_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, "*"
    return tables_dir.rstrip("/"), f"{name}.parquet"


def _run(spark: SparkSession, tables_dir: str, export: str, start: Callable,
         namespace: str | None, checkpoint: str | None) -> str:
    """Process every row of an export that is there now; return the namespace with the results."""
    namespace = create_namespace(spark, namespace)
    source, glob = _stream_source(spark, tables_dir, export)
    start(spark, source, namespace, checkpoint or run_folder(spark, f"{export}_checkpoint"), glob=glob).awaitTermination()
    return namespace


def stream_grant_changes(spark: SparkSession, tables_dir: str, namespace: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Grant changes appended by the streaming validator once all requests are processed."""
    ns = _run(spark, tables_dir, "grant_requests", requests.start_grant_change_stream, namespace, checkpoint)
    return batch_log.read_log(spark, f"{ns}.grant_changes")


def stream_deployment_create_changes(spark: SparkSession, tables_dir: str, namespace: str | None = None,
                                     checkpoint: str | None = None) -> DataFrame:
    """Create changes appended by the streaming validator once all requests are processed."""
    ns = _run(spark, tables_dir, "pipeline_requests", requests.start_create_change_stream, namespace, checkpoint)
    return batch_log.read_log(spark, f"{ns}.create_changes")


def stream_assignment_ingest(spark: SparkSession, tables_dir: str, namespace: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """The de-duplicated assignment table after streaming the whole flat export."""
    ns = _run(spark, tables_dir, "assignment_rows", state_tables.start_assignment_ingest, namespace, checkpoint)
    return spark.table(f"{ns}.assignments")


def stream_listing_upsert(spark: SparkSession, tables_dir: str, namespace: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """The current-state connections table after streaming the whole listing."""
    ns = _run(spark, tables_dir, "connection_listing", state_tables.start_listing_upsert, namespace, checkpoint)
    return spark.table(f"{ns}.connections_current")

"""Validate request documents as they arrive; append changes and quarantined rejects.

Each micro-batch goes to two catalog tables, one of changes and one of rejected requests.
A stopped stream that is started again with its checkpoint goes on where it stopped; the
batch that was under way runs again and adds only what is not there yet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tenantlens import schemas
from tenantlens.operators import changes
from tenantlens.operators import validation as val
from tenantlens.streaming import batch_log


def read_export_stream(spark: SparkSession, source_dir: str, schema: StructType, glob: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of one export arriving in ``source_dir``, as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_batches(df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool, name: str) -> StreamingQuery:
    """Start a stream that hands each micro-batch to ``handle``: all files there now, or for good."""
    writer = df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _start(requests: DataFrame, check: Callable, outputs: dict[str, Callable], namespace: str, checkpoint: str,
           available_now: bool, name: str) -> StreamingQuery:
    spark = requests.sparkSession
    nothing = check(spark.createDataFrame([], requests.schema))
    for table, output in outputs.items():
        batch_log.create_log(spark, namespace, table, output(nothing).schema)

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        checked = check(batch)
        for table, output in outputs.items():
            batch_log.append_batch(output(checked), namespace, table, checkpoint, batch_id)

    return start_batches(requests, log_batch, checkpoint, available_now, name)


def start_grant_change_stream(spark: SparkSession, source_dir: str, namespace: str, checkpoint: str,
                              glob: str = "grant_requests*.parquet", available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append to ``grant_changes`` and ``grant_quarantine`` in ``namespace``."""
    requests = read_export_stream(spark, source_dir, schemas.GRANT_REQUESTS, glob, max_files_per_trigger)
    outputs = {"grant_changes": lambda checked: changes.grant_changes(checked.where("is_valid")),
               "grant_quarantine": changes.grant_quarantine}
    return _start(requests, val.validate_grants, outputs, namespace, checkpoint, available_now, "grant_changes")


def start_create_change_stream(spark: SparkSession, source_dir: str, namespace: str, checkpoint: str,
                               glob: str = "pipeline_requests*.parquet", available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append to ``create_changes`` and ``create_quarantine`` in ``namespace``."""
    requests = read_export_stream(spark, source_dir, schemas.PIPELINE_REQUESTS, glob, max_files_per_trigger)
    outputs = {"create_changes": lambda checked: changes.pipeline_changes(checked.where("is_valid")),
               "create_quarantine": changes.spec_quarantine}
    return _start(requests, val.validate_specs, outputs, namespace, checkpoint, available_now, "create_changes")

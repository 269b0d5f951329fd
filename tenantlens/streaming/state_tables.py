"""Streams that keep a current state: each micro-batch is reduced and logged, and every few are merged into the stored state.

Reading a state folds the stored one with the batches since, fewer than ``merge_every``, so
its cost doesn't grow with the age of the stream. A merge changes what readers see in one
catalog operation and can be repeated, so a stop at any point loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tenantlens import schemas
from tenantlens.functions.columns import rename_columns
from tenantlens.operators.inventory import ASSIGNMENT_TUPLE, latest_listing
from tenantlens.streaming import batch_log
from tenantlens.streaming.requests import read_export_stream, start_batches

ASSIGNMENT_STATE = StructType([
    *(StructField(name, StringType()) for name in ASSIGNMENT_TUPLE),
    StructField("n_rows", LongType()),
    StructField("first_fetched_at", TimestampType()),
    StructField("last_fetched_at", TimestampType())])
ASSIGNMENT_FOLD = f"""
SELECT {', '.join(ASSIGNMENT_TUPLE)}, sum(n_rows) AS n_rows,
       min(first_fetched_at) AS first_fetched_at, max(last_fetched_at) AS last_fetched_at
FROM {{rows}}
GROUP BY {', '.join(ASSIGNMENT_TUPLE)}
"""
LISTING_COLUMNS = ", ".join(schemas.CONNECTION_LISTING.names)
LISTING_FOLD = f"""
SELECT {LISTING_COLUMNS}
FROM (SELECT *, max(listed_at) OVER (PARTITION BY connection_id) AS newest
      FROM (SELECT DISTINCT {LISTING_COLUMNS} FROM {{rows}}))
WHERE listed_at = newest
"""


#: Micro-batches between two merges into the stored state. Each merge rewrites the state once.
MERGE_EVERY = 20


def count_assignments(rows: DataFrame) -> DataFrame:
    """One row per assignment tuple (nulls equal): its rows, first and last fetch time."""
    return rows.groupBy(*ASSIGNMENT_TUPLE).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"))


def start_assignment_ingest(spark: SparkSession, source_dir: str, namespace: str, checkpoint: str,
                            table: str = "assignments", glob: str = "assignment_rows*.parquet",
                            available_now: bool = True, max_files_per_trigger: int | None = None,
                            merge_every: int = MERGE_EVERY
                            ) -> StreamingQuery:
    """De-duplicate the flat assignment export into ``namespace.table`` as it arrives.

    Each batch logs its own tuples with their counts; the view adds the counts up. Late rows
    count like any other, and the stream itself keeps no state.
    """
    log = batch_log.create_log(spark, namespace, f"{table}_batches", ASSIGNMENT_STATE)
    batch_log.state_view(spark, namespace, table, log, ASSIGNMENT_STATE, ASSIGNMENT_FOLD)
    rows = rename_columns(read_export_stream(spark, source_dir, schemas.ASSIGNMENT_ROWS, glob, max_files_per_trigger))

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        batch_log.append_batch(count_assignments(batch), namespace, f"{table}_batches", checkpoint, batch_id)
        if (batch_id + 1) % merge_every == 0:
            compact_assignments(batch.sparkSession, namespace, table)

    return start_batches(rows, log_batch, checkpoint, available_now, f"{table}_ingest")


def compact_assignments(spark: SparkSession, namespace: str, table: str = "assignments") -> bool:
    """Store the assignment table's state, so that reading it folds only later batches."""
    return batch_log.compact(spark, namespace, table, f"{namespace}.{table}_batches", ASSIGNMENT_STATE, ASSIGNMENT_FOLD)


def start_listing_upsert(spark: SparkSession, source_dir: str, namespace: str, checkpoint: str,
                         table: str = "connections_current", glob: str = "connection_listing*.parquet",
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         merge_every: int = MERGE_EVERY
                         ) -> StreamingQuery:
    """Keep ``namespace.table`` equal to the latest listing of each connection as rows arrive.

    A later row replaces the stored ones, an equal-time different row joins them, an
    earlier or identical row changes nothing.
    """
    log = batch_log.create_log(spark, namespace, f"{table}_batches", schemas.CONNECTION_LISTING)
    batch_log.state_view(spark, namespace, table, log, schemas.CONNECTION_LISTING, LISTING_FOLD)
    listing = read_export_stream(spark, source_dir, schemas.CONNECTION_LISTING, glob, max_files_per_trigger)

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        batch_log.append_batch(latest_listing(batch), namespace, f"{table}_batches", checkpoint, batch_id)
        if (batch_id + 1) % merge_every == 0:
            compact_listing(batch.sparkSession, namespace, table)

    return start_batches(listing, log_batch, checkpoint, available_now, f"{table}_upsert")


def compact_listing(spark: SparkSession, namespace: str, table: str = "connections_current") -> bool:
    """Store the current listing, so that reading it folds only later batches."""
    return batch_log.compact(spark, namespace, table, f"{namespace}.{table}_batches", schemas.CONNECTION_LISTING,
                             LISTING_FOLD)

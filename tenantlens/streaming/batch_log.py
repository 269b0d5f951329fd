"""Tables that streams append to, one partition for each micro-batch.

A micro-batch is written to a folder of its own and becomes visible by one catalog
operation that adds its partition. A batch that runs again after a stop finds its
partition and changes nothing, so every input row counts once. What a batch costs
depends on the batch, not on the table.

``state_view`` shows a log folded to its current state; ``compact`` stores that state, so
that reading it again needs only the batches that came later.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenantlens.sources.catalog import namespace_folder

PARTITION = "stream string, batch_id bigint"


def _columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}`" for f in schema.fields)


def create_log(spark: SparkSession, namespace: str, table: str, schema: StructType) -> str:
    """Create the empty log ``namespace.table`` unless it exists; return its name."""
    name = f"{namespace}.{table}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, {PARTITION}) USING parquet "
              f"PARTITIONED BY (stream, batch_id) LOCATION '{namespace_folder(spark, namespace)}/{table}'")
    return name


def read_log(spark: SparkSession, name: str) -> DataFrame:
    """All rows appended so far, without the columns that name their batch."""
    return spark.table(name).drop("stream", "batch_id")


def append_batch(batch: DataFrame, namespace: str, table: str, checkpoint: str, batch_id: int) -> None:
    """Add one micro-batch of the stream with this checkpoint, unless it is there already."""
    spark = batch.sparkSession
    stream = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]
    partition = f"PARTITION (stream = '{stream}', batch_id = {int(batch_id)})"
    if spark.sql(f"SHOW PARTITIONS {namespace}.{table} {partition}").take(1):
        return
    folder = f"{namespace_folder(spark, namespace)}/{table}/{stream}-{int(batch_id)}-{uuid.uuid4().hex[:8]}"
    batch.write.parquet(folder)
    spark.sql(f"ALTER TABLE {namespace}.{table} ADD {partition} LOCATION '{folder}'")


def _last_batches(spark: SparkSession, log: str) -> dict[str, int]:
    """The latest batch of each stream: one row per stream, from the catalog alone."""
    parts = spark.sql(f"SHOW PARTITIONS {log}").selectExpr(
        "regexp_extract(partition, 'stream=([^/]*)', 1) AS stream",
        "CAST(regexp_extract(partition, 'batch_id=([0-9]+)', 1) AS BIGINT) AS batch_id")
    return {r.stream: r.last for r in parts.groupBy("stream").agg({"batch_id": "max"}).toDF("stream", "last").collect()}


def state_view(spark: SparkSession, namespace: str, view: str, log: str, schema: StructType, fold: str) -> str:
    """Create ``namespace.view`` over a log unless it exists; ``fold`` is a query over ``{rows}``."""
    rows = f"(SELECT {_columns(schema)} FROM {log})"
    spark.sql(f"CREATE VIEW IF NOT EXISTS {namespace}.{view} AS {fold.format(rows=rows)}")
    return f"{namespace}.{view}"


def compact(spark: SparkSession, namespace: str, view: str, log: str, schema: StructType, fold: str) -> bool:
    """Store the state a view shows and let the view fold only later batches into it.

    The view changes in one catalog operation. If a batch arrived while the state was being
    written, the view stays as it was and the result is False: try again later.
    """
    before = _last_batches(spark, log)
    if not before:
        return True
    folder = f"{namespace_folder(spark, namespace)}/{view}_states/{uuid.uuid4().hex}"
    spark.table(f"{namespace}.{view}").write.parquet(folder)
    if _last_batches(spark, log) != before:
        return False
    folded = " OR ".join(f"(stream = '{stream}' AND batch_id <= {last})" for stream, last in before.items())
    rows = (f"(SELECT {_columns(schema)} FROM parquet.`{folder}` UNION ALL "
            f"SELECT {_columns(schema)} FROM {log} WHERE NOT ({folded}))")
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{view} AS {fold.format(rows=rows)}")
    return True

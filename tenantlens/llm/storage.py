"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.sources.catalog import run_folder


def stored(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the steps before.
    ``options`` are those of Spark's Parquet writer.
    """
    path = f"{run_folder(df.sparkSession, purpose)}/{uuid.uuid4().hex[:8]}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Names that Hadoop's connectors give to storage which Arrow knows by another name.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "gs": "gs", "hdfs": "hdfs", "viewfs": "viewfs", "abfs": "abfs", "abfss": "abfss"}


def arrow_uri(location: str) -> str:
    """A full Hadoop location as the URI by which Arrow's file systems open the same folder."""
    location = quote(location, safe="/:@%=,+")
    scheme, colon, rest = location.partition(":")
    if location.startswith("/") or scheme == "file":
        return "file:///" + (rest if colon and scheme == "file" else location).lstrip("/")
    if scheme not in {*ARROW_SCHEMES, "s3"}:
        raise ValueError(f"Python tasks cannot write to {location!r}")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def shared_uri(spark: SparkSession, folder: str) -> str:
    """Where Python tasks find ``folder``, resolved as Spark does: without a scheme it lies in the default file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return arrow_uri(path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString())


def small_side(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df`` marked for a broadcast if it was counted to have at most ``rows`` (short) rows."""
    return F.broadcast(df) if df.count() <= rows else df


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

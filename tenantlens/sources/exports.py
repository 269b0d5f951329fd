"""Declared-schema reads of the collectors' exports.

Each export is one Parquet dataset named after its table under a common folder (or
any URI Spark can read). Reads always pass the declared schema, so an empty or
all-null export still yields a typed frame and the scan prunes unused columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens import schemas
from tenantlens.functions.columns import conform_elements, conform_schema, rename_columns


def export_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one export with its declared schema."""
    schema = schemas.EXPORT_SCHEMAS[name]
    return spark.read.schema(schema).format(fmt).load(export_path(tables_dir, name))


def scan_connections(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw connection listing, every row kept and every value unchanged."""
    return spark.read.schema(schemas.CONNECTION_LISTING).format(fmt).load(path)


def read_raw_export(spark: SparkSession, path: str, schema=None, fmt: str = "csv", **options) -> DataFrame:
    """An export that carries the raw headers ("Connection Id", "Principal Id", ...).

    The headers are mapped to snake case, columns missing from the export become typed
    nulls, and values are cast to the declared schema (by default the connection
    listing's). Extra reader options (delimiter, encoding, ...) pass through.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    renamed = rename_columns(reader.options(**options).load(path))
    if "connection_id" not in renamed.columns:
        raise ValueError(f"{path} has no column 'Connection Id'")
    schema = schema or schemas.CONNECTION_LISTING
    if "assignments" in schema.fieldNames() and "assignments" in renamed.columns:
        renamed = conform_elements(renamed, "assignments", schemas.ASSIGNMENT_ELEMENT)
    return conform_schema(renamed, schema)


def store_raw_listing(spark: SparkSession, path: str, tables_dir: str, **options) -> None:
    """Store a connection listing with raw headers as the listing of an exports folder.

    Rows without a listing time get the time of this call, so the listing counts as the
    current state. A folder that already has a listing is refused.
    """
    listed_at = F.coalesce("listed_at", F.current_timestamp())
    (read_raw_export(spark, path, **options).withColumn("listed_at", listed_at)
     .write.parquet(export_path(tables_dir, "connection_listing")))


def scan_pipelines(spark: SparkSession, path: str) -> DataFrame:
    """Created-pipeline documents stored as JSON files (one document per line).

    Read with the declared created-pipeline schema; keeps id, name and description.
    """
    return (spark.read.schema(schemas.CREATED_PIPELINE_DOC).json(path)
            .select("id", "displayName", "description"))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load a stored table by path."""
    return spark.read.format(fmt).load(path)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Every column of a catalog table or view."""
    return spark.table(name)

"""Stored tables and views: atomic snapshot overwrite, the access-report view, listing.

Tables live in a catalog namespace whose files sit in a shared folder. A snapshot
overwrite never writes into the folder a table currently reads: it writes a new
version folder and then points the table at it with one catalog operation. A failed or
stopped write therefore leaves the previous snapshot readable, and a frame may be
written over the very table it reads.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints: ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor reaches. Only a local
    session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tenantlens-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{_check_ident(purpose)}-{uuid.uuid4().hex[:12]}"


def create_namespace(spark: SparkSession, namespace: str | None = None, location: str | None = None) -> str:
    """Create a namespace (a fresh one when no name is given) with files in the shared folder."""
    name = _check_ident(namespace or f"tenantlens_{uuid.uuid4().hex[:12]}")
    where = location or f"{shared_dir(spark)}/warehouse/{name}.db"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION '{where}'")
    return name


def namespace_folder(spark: SparkSession, namespace: str) -> str:
    """Where the files of a namespace's tables lie."""
    rows = spark.sql(f"DESCRIBE NAMESPACE {namespace}").collect()
    info = {r[0]: r[1] for r in rows}
    return info["Location"].rstrip("/")


def write_version(df: DataFrame, namespace: str, table: str, fmt: str = "parquet") -> str:
    """Write ``df`` beside the versions of a table without showing it there; return its folder.

    A frame whose columns the table would refuse is refused before anything is written.
    Parquet is compressed with zstd: most columns hold random hex ids, which Spark's
    default codec hardly shrinks.
    """
    _added_columns(df, f"{_check_ident(namespace)}.{_check_ident(table)}")
    version = f"{namespace_folder(df.sparkSession, namespace)}/{table}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    codec = {"compression": "zstd"} if fmt == "parquet" else {}
    df.write.format(fmt).options(**codec).mode("errorifexists").save(version)
    return version


def _added_columns(df: DataFrame, name: str) -> list:
    """Columns that ``df`` adds after those of an existing table; any other change is refused."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        return []
    current = [(f.name, f.dataType) for f in spark.table(name).schema.fields]
    new = [(f.name, f.dataType) for f in df.schema.fields]
    if new[:len(current)] != current:
        raise ValueError(f"{name} has columns {current}; a snapshot may only add columns after them, not {new}")
    return df.schema.fields[len(current):]


def show_version(df: DataFrame, version: str, namespace: str, table: str, fmt: str = "parquet") -> str:
    """Point the table at a written version of ``df`` in one catalog operation; return the table name."""
    spark = df.sparkSession
    name = f"{_check_ident(namespace)}.{_check_ident(table)}"
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{version}'")
        return name
    if added := _added_columns(df, name):
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in added)})")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
    spark.catalog.refreshTable(name)
    return name


def write_snapshot(df: DataFrame, namespace: str, table: str, fmt: str = "parquet") -> str:
    """Overwrite a catalog table with ``df`` as one atomic swap; return the table name.

    The rows go to a new version folder beside the table's earlier versions; only when
    that write has succeeded is the table pointed at it. Readers see the old snapshot
    or the new one, never a mix. A snapshot may add columns after the existing ones;
    any other schema change is refused before writing. Earlier version folders are left
    in place for the storage's retention policy to expire.
    """
    return show_version(df, write_version(df, namespace, table, fmt), namespace, table, fmt)


ACCESS_REPORT_VIEW_SQL = """
CREATE OR REPLACE VIEW {ns}.{view} AS
SELECT /*+ SHUFFLE_HASH(p) */
       c.connection_id,
       c.connection_name,
       c.gateway_id,
       c.connectivity_type,
       c.connection_path,
       c.connection_type,
       p.principal_id,
       c.principal_type,
       p.principal_name,
       c.role
FROM {ns}.{connections} AS c
LEFT JOIN {ns}.{principals} AS p
  ON c.principal_id = p.principal_id
"""


def publish_view(spark: SparkSession, namespace: str, view: str = "connections_principals_view",
                 connections_table: str = "connections", principals_table: str = "principals") -> str:
    """Create or replace the access-report view over the two stored tables.

    The principal id comes from the principals side, as the published report always
    had it: a connection row whose principal is missing from the principals table shows
    a null id and name, which makes a stale principals table visible. The view is
    resolved at query time, so it reflects later rewrites of either table. Each task looks
    names up in its share of the principals, so the far larger connections aren't sorted.
    """
    for part in (namespace, view, connections_table, principals_table):
        _check_ident(part)
    spark.sql(ACCESS_REPORT_VIEW_SQL.format(ns=namespace, view=view, connections=connections_table,
                                            principals=principals_table))
    return f"{namespace}.{view}"


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Names of the tables and views in a namespace, temporary views left out."""
    return (spark.sql(f"SHOW TABLES IN {_check_ident(namespace)}")
            .where("NOT isTemporary")
            .selectExpr("lower(tableName) AS table_name"))

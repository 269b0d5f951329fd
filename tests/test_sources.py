"""Declared-schema reads: extra columns are ignored, missing ones read as typed nulls."""

from pyspark.sql import functions as F

from tenantlens import schemas
from tenantlens.sources.exports import read_export, read_table, scan_connections


def test_declared_schema_ignores_extra_and_fills_missing(spark, small_dir, tmp_path):
    folder = str(tmp_path)
    listing = spark.read.parquet(f"{small_dir}/connection_listing.parquet")
    (listing.drop("privacy_level").withColumn("extra", F.lit(1))
     .write.parquet(f"{folder}/connection_listing.parquet"))
    got = read_export(spark, folder, "connection_listing")
    assert got.schema == schemas.CONNECTION_LISTING
    assert got.where("privacy_level IS NOT NULL").count() == 0
    assert got.count() == listing.count()
    same = scan_connections(spark, f"{folder}/connection_listing.parquet")
    assert same.schema == schemas.CONNECTION_LISTING


def test_empty_export_keeps_its_types(spark, tmp_path):
    path = str(tmp_path / "grant_requests.parquet")
    spark.createDataFrame([], schemas.GRANT_REQUESTS).write.parquet(path)
    got = read_export(spark, str(tmp_path), "grant_requests")
    assert got.schema == schemas.GRANT_REQUESTS and got.count() == 0
    assert read_table(spark, path).count() == 0

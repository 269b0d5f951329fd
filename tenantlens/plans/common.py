"""Shared plumbing of the jobs: reading the exports and writing the stored outputs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tenantlens.operators import inventory as inv
from tenantlens.sources.catalog import create_namespace, write_snapshot
from tenantlens.sources.exports import read_export


class Exports:
    """The collectors' exports under one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_export(self.spark, self.tables_dir, name)

    def listing(self) -> DataFrame:
        return self.table("connection_listing")

    def flat_assignments(self) -> DataFrame:
        """The flat export with its columns under their snake-case names."""
        return inv.rename_assignment_export(self.table("assignment_rows"))

    def paged_assignments(self) -> DataFrame:
        return inv.scan_role_assignment_pages(self.table("assignment_pages"))

    def connections(self) -> DataFrame:
        """The connection side of the inventory: the latest listing of each connection."""
        return inv.latest_listing(self.listing())

    def assignment_tuples(self) -> DataFrame:
        """The tuples of both exports as delivered, with repeats."""
        return inv.assignment_tuples(self.flat_assignments(), self.paged_assignments())

    def assignments(self) -> DataFrame:
        """The assignment side of the inventory: distinct tuples of both exports."""
        return inv.assignment_set(self.flat_assignments(), self.paged_assignments())

    def inventory(self, marked: bool = False) -> DataFrame:
        """The inventory; with ``marked`` it keeps the internal from-an-assignment flag."""
        df = inv.inventory_with_marker(self.listing(), self.flat_assignments(), self.paged_assignments())
        return df if marked else df.drop(inv.ASSIGNED)

    def inventory_to_store(self) -> DataFrame:
        """The inventory built for writing it whole; assignments are counted by connection at once."""
        return inv.build_inventory(self.listing(), self.flat_assignments(), self.paged_assignments())


def store(df: DataFrame, namespace: str | None, table: str) -> tuple[str, DataFrame]:
    """Write ``df`` as table ``table`` (a fresh namespace when none is given); read it back."""
    ns = create_namespace(df.sparkSession, namespace)
    name = write_snapshot(df, ns, table)
    return ns, df.sparkSession.table(name)


def store_split(df: DataFrame, parts: dict[str, DataFrame], namespace: str | None) -> tuple[str, dict[str, DataFrame]]:
    """Write several outputs derived from ``df``, computing ``df`` once for all of them."""
    spark = df.sparkSession
    ns = create_namespace(spark, namespace)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        names = {table: write_snapshot(part, ns, table) for table, part in parts.items()}
    finally:
        df.unpersist()
    return ns, {table: spark.table(name) for table, name in names.items()}

"""Gapless numbers within groups of any size, without a task per group."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantlens.sources.catalog import run_folder


def number_within(rows: DataFrame, group: str, order: list[str], out: str) -> DataFrame:
    """``rows`` with ``out``: their places from 1 within each ``group`` by ``order``.

    A window over the group would read a group that holds most rows in one task. Here rows
    are dealt to ranges of (group, order), so a large group spans many tasks; each range is
    numbered apart and shifted by the group's rows in the ranges before it. The ranges are
    stored first, as a lost task might otherwise deal them anew. ``order`` must be unique
    within the group.
    """
    spark = rows.sparkSession
    path = f"{run_folder(spark, 'numbering')}/{uuid.uuid4().hex[:8]}"
    dealt = rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id())
    dealt.write.parquet(path)
    ranges = spark.read.schema(dealt.schema).parquet(path)
    before = F.sum("_rows").over(Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    shifts = (ranges.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_shift", F.coalesce(before, F.lit(0))).drop("_rows"))
    within = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    return (ranges.withColumn("_within", within).join(shifts, [group, "_range"])
            .withColumn(out, (F.col("_shift") + F.col("_within")).cast("int")).select(*rows.columns, out))

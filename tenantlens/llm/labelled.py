"""Labelled documents for training: a bounded choice of rows, apart from the held-out fold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(key: Column) -> Column:
    """Whether a document is never trained on: crc32 of its id's text mod 5 is 0; false for a null id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text",
                   max_rows: int = 20_000) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents outside the held-out fold.

    The choice is by a hash of the id, so reruns agree. Rows without id or label are left
    out. The chosen labels are few by construction and are broadcast.
    """
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull() & ~held_out(F.col(key)))
              .select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("key"), "label").limit(max_rows).dropDuplicates(["key"]))
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
            .select("text", "label"))

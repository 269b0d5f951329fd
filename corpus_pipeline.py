"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. Its result is stored as
Parquet and read back as the next stage's ``docs``, so a lost executor or a stopped run
costs one stage. All stages but the last return the columns of the documents they got.

    spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tenantlens.llm.exact_duplicates import distinct_texts
from tenantlens.llm.mixing import mixed_documents
from tenantlens.llm.near_duplicates import without_near_duplicates
from tenantlens.llm.quality import good_documents
from tenantlens.llm.sentencepiece_codec import load_model, with_token_ids
from tenantlens.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts."""
    return good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return distinct_texts(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each group of near duplicates."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix to the source weights uses them."""
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document of the mix with its SentencePiece ids.

    Executors still hold memory of the stages before, so the encoder works in small blocks.
    """
    return with_token_ids(docs, load_model(remembered_units=100_000, block_chars=500_000, table_cells=1 << 17))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])

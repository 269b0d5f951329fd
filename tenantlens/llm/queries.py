"""The operators of this package applied to whole tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.llm.exact_duplicates import duplicate_report
from tenantlens.llm.frequent_lines import line_frequency_report
from tenantlens.llm.hamming_duplicates import similar_documents as signature_groups
from tenantlens.llm.licences import licence_notices
from tenantlens.llm.mixing import mixing_report
from tenantlens.llm.near_duplicates import near_duplicate_groups
from tenantlens.llm.quality import quality_scores
from tenantlens.llm.sentencepiece_codec import load_model, with_token_ids
from tenantlens.llm.toxicity import toxicity_scores
from tenantlens.llm.training_order import write_training_order
from tenantlens.llm.warc import archived_pages


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix to the source weights takes."""
    return mixing_report(table(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the one that stays of all documents with its text."""
    return duplicate_report(table(spark, tables_dir, "documents"))


def licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents with its family."""
    return licence_notices(table(spark, tables_dir, "documents"))


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of the token sequences of all documents, written as shards in training order."""
    return write_training_order(table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the smallest id of its group of near duplicates."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"))


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document, learnt from the labelled ones."""
    return quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def sentencepiece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of each document, and whether decoding them returns its text."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = with_token_ids(documents, load_model(), decoded="decoded")
    return decoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"),
                          F.col("decoded").eqNullSafe(F.replace("text", F.lit("▁"), F.lit(" "))).alias("round_trip"))


def line_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line statistics of each document, and whether the quality rules keep it."""
    return line_frequency_report(table(spark, tables_dir, "documents"))


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page as it comes back from the WARC archives it was written to."""
    return archived_pages(table(spark, tables_dir, "pages"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of each document, learnt from the labelled ones."""
    return toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its group of texts that share most pairs of neighbouring words."""
    return signature_groups(table(spark, tables_dir, "documents"))

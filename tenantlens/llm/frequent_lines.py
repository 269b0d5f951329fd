"""Quality rules on words and lines, with lines that many documents of a host share.

Text rules look at one document. The cross-document rule counts in how many documents of a
host each line appears, takes out lines above the limit (menus, notices, boilerplate) and
rejects documents of which too little remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def _lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))


def _line_key(host: Column, line: Column) -> Column:
    """One number for a host and a line without case and outer spaces."""
    return F.xxhash64(host, F.lower(F.trim(line)))


def text_statistics(docs: DataFrame, text: str) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the whole text."""
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.withColumn("words", F.regexp_extract_all(content, F.lit(WORD), F.lit(0))).withColumn("lines", _lines(content))
    count = F.size("words")
    rows = rows.select(
        "*", count.cast("long").alias("n_words"),
        F.length(F.translate(content, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(content) - F.length(F.translate(content, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(count >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), F.greatest(count - 3, F.lit(0))), lambda i: F.struct(
            F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("hash"),
            i.alias("at"))))).alias("windows")).drop("words", "lines")
    repeated = F.filter("windows", lambda w, i: (w["hash"] == F.get("windows", i - 1)["hash"])
                        | (w["hash"] == F.get("windows", i + 1)["hash"]))
    covered = F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))
    return rows.withColumn("n_repeat_words", F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long")).drop("windows")


def frequent_lines(docs: DataFrame, host: str = "source", text: str = "text", max_share: float = 0.02,
                   min_docs: int = 20) -> DataFrame:
    """(line, n_docs): keys of lines in more than ``max_share`` of a host's documents, and more than ``min_docs``.

    Rows of a host with the same text count as one document, or a text with many copies
    would turn its own lines into boilerplate.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(host).alias("host"), F.xxhash64(content).alias("document"), _lines(content).alias("lines"))
    limits = rows.groupBy("host").agg((F.count_distinct("document") * max_share).alias("limit"))
    keys = F.array_distinct(F.transform("lines", lambda line: _line_key(F.col("host"), line)))
    return (rows.select("host", "document", keys.alias("keys")).dropDuplicates(["host", "document"])
            .select("host", F.explode("keys").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n_docs"))
            .where(F.col("n_docs") > min_docs).join(limits.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of")))
            .where("n_docs > limit").select("line", "n_docs"))


def _removals(docs: DataFrame, key: str, host: str, text: str, **limits) -> DataFrame:
    """(document, removed_at, removed_chars) of each document that has frequent lines.

    ``document`` is a hash of key and text; rows that repeat both are one document.
    """
    rows = docs.select(F.xxhash64(key, text).alias("document"), F.col(host).alias("host"),
                       F.posexplode(F.split(F.col(text), "\n", -1)).alias("at", "content")).where(F.col("content").rlike(WORD))
    rows = rows.select("document", "at", _line_key(F.col("host"), F.col("content")).alias("line"),
                       F.length(F.translate("content", " \t\n\x0b\x0c\r", "")).alias("chars"))
    return (rows.join(frequent_lines(docs, host, text, **limits), "line").dropDuplicates(["document", "at"])
            .groupBy("document").agg(F.collect_set("at").alias("removed_at"), F.sum("chars").alias("removed_chars")))


def line_frequency_report(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text",
                          max_removed: float = 0.5, **limits) -> DataFrame:
    """Word and line statistics of each document, and whether the rules keep it.

    ``base_failed``: fewer than 50 words, or more than half of them in three-word windows
    found twice or more. ``kept`` is false then, and when frequent lines make up more than
    ``max_removed`` of the characters. Null texts count as empty; a null host is a host.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(host).alias("host"), F.col(text).alias("text"))
    found = _removals(texts, "key", "host", "text", **limits).select("document", "removed_chars")
    base = text_statistics(texts, "text").withColumn("document", F.xxhash64("key", "text")).drop("text", "host")
    rows = base.join(found, "document", "left").withColumn("removed_chars", F.coalesce("removed_chars", F.lit(0)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.select(F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"),
                       (~failed & (F.col("removed_chars") <= max_removed * F.col("word_chars"))).alias("kept"),
                       "removed_chars")


def without_frequent_lines(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text",
                           **limits) -> DataFrame:
    """``docs`` with frequent lines taken out of the text; other rows and columns as they are."""
    found = _removals(docs, key, host, text, **limits).select("document", "removed_at")
    row = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(key, text).alias("document")).join(found, "document", "left")
    content = F.split(F.col("row")[text], "\n", -1)
    rest = F.array_join(F.filter(content, lambda line, i: ~F.array_contains("removed_at", i)), "\n")
    return row.select(*(F.when(F.col("removed_at").isNull(), F.col("row")[c]).otherwise(rest).alias(c)
                        if c == text else F.col("row")[c].alias(c) for c in docs.columns))

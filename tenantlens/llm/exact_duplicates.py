"""Exact duplicates, found by inserting whole texts into compressed radix tries.

Texts are equal when their UTF-8 bytes are, after lower-casing A-Z. Rows are dealt by
length and content hash and arrive sorted by both, so all bytes under one (length, hash)
form one subtree. It is complete when the next one begins; its terminal nodes are then
written out and the memory is freed. Spark's sort spills what does not fit. Every scan
task first reduces its own copies, so a text copied many times never piles up in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tenantlens.llm.storage import spare_name
from tenantlens.llm.words import encode


def _common_length(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    differs = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
    return int(differs.argmax()) if differs.any() else size


class RadixTrie:
    """Byte strings as paths of labelled edges; a terminal node stores what was put there."""

    def __init__(self):
        self.root: list = [b"", {}, None]  # label, children by first byte, stored value

    def node(self, data: bytes) -> list:
        """The terminal node of ``data``, inserted when absent. Its last item is free to use."""
        node, at = self.root, 0
        while at < len(data):
            child = node[1].get(data[at])
            if child is None:
                child = node[1][data[at]] = [data[at:], {}, None]
                return child
            if not data.startswith(child[0], at):
                shared = _common_length(child[0], data[at:at + len(child[0])])
                upper = [child[0][:shared], {child[0][shared]: child}, None]
                child[0] = child[0][shared:]
                node[1][data[at]] = child = upper
            node, at = child, at + len(child[0])
        return node

    def values(self) -> Iterator:
        """What the terminal nodes store."""
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            if node[2] is not None:
                yield node[2]
            waiting.extend(node[1].values())


def _better(new, old, largest: bool) -> bool:
    """Whether the row with id ``new`` stays rather than that with id ``old``; null ids go first."""
    if new is None or old is None:
        return old is None and new is not None
    return new > old if largest else new < old


def _put(trie: RadixTrie, data: bytes, key, copies: int, row, largest: bool) -> None:
    node = trie.node(data)
    if node[2] is None:
        node[2] = [key, copies, row]
        return
    node[2][1] += copies
    if _better(key, node[2][0], largest):
        node[2][0], node[2][2] = key, row


def _reduce_batches(key: str, text: str, largest: bool, names: list[str]):
    """One row for each text of a batch, with its copies, length, content hash and SHA-256."""
    def run(batches):
        for batch in batches:
            trie = RadixTrie()
            data = [encode(t) for t in batch.column(text).to_pylist()]
            for i, (k, d) in enumerate(zip(batch.column(key).to_pylist(), data)):
                _put(trie, d, k, 1, i, largest)
            kept = list(trie.values())
            if not kept:
                continue
            rows = [v[2] for v in kept]
            digests = [hashlib.sha256(data[i]) for i in rows]
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(rows)).columns, pa.array([v[1] for v in kept], pa.int64()),
                 pa.array([len(data[i]) for i in rows], pa.int64()),
                 pa.array([int.from_bytes(d.digest()[:8], "big", signed=True) for d in digests], pa.int64()),
                 pa.array([d.hexdigest() for d in digests])], [*batch.schema.names, *names])
    return run


def _merge_subtrees(key: str, text: str, largest: bool, names: list[str]):
    """Merge the rows of each (length, content hash) subtree; rows arrive sorted by both."""
    copies, length, content, _ = names

    def finished(trie: RadixTrie) -> Iterator[pa.RecordBatch]:
        for _, count, (batch, i) in trie.values():
            at = batch.schema.get_field_index(copies)
            yield batch.slice(i, 1).set_column(at, copies, pa.array([count], pa.int64()))

    def joined(rows: list) -> Iterator[pa.RecordBatch]:
        yield from pa.Table.from_batches(rows).combine_chunks().to_batches()

    def run(batches):
        subtree, trie, out, held = None, RadixTrie(), [], 0
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in (length, content, key, copies, text))
            for i, (size, digest, k, count, value) in enumerate(zip(*columns)):
                if (size, digest) != subtree:
                    out.extend(finished(trie))
                    subtree, trie = (size, digest), RadixTrie()
                    held += size
                    if held > 8 << 20 or len(out) > 2000:
                        if out:
                            yield from joined(out)
                        out, held = [], 0
                _put(trie, encode(value), k, count, (batch, i), largest)
        out.extend(finished(trie))
        if out:
            yield from joined(out)
    return run


def distinct_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", largest: bool = True) -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with all their columns.

    Of equal texts the row with the largest ``key`` stays (or the smallest); a null key
    loses to any other. Null counts as the empty text. Columns ``copies`` (rows with that
    text) and ``text_sha256`` (of the lower-cased text) are added, under longer names if
    ``docs`` has such columns. An empty table gives an empty result.
    """
    names = [spare_name(docs, n) for n in ("copies", "text_length", "content_hash", "text_sha256")]
    schema = StructType([*docs.schema.fields, *(StructField(n, LongType()) for n in names[:3]),
                         StructField(names[3], StringType())])
    by = names[1:3]
    return (docs.mapInArrow(_reduce_batches(key, text, largest, names), schema)
            .repartition(*by).sortWithinPartitions(*by)
            .mapInArrow(_merge_subtrees(key, text, largest, names), schema).drop(*by))


def _hash_texts(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array([hashlib.sha256(encode(t)).hexdigest() for t in batch.column("text").to_pylist()])],
            ["key", "text_sha256"])


def duplicate_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, keep_id, group_size, kept, text_sha256) for every row of ``docs``, dropped ones too.

    ``keep_id`` is the key of the row that stays for the row's text. Rows that repeat both
    key and text are one document, so all of them say ``kept``.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    groups = distinct_texts(texts, "key", "text").select(
        F.col("key").alias("keep_id"), F.col("copies").alias("group_size"), "text_sha256")
    rows = texts.mapInArrow(_hash_texts, StructType([texts.schema["key"], StructField("text_sha256", StringType())]))
    return rows.join(groups, "text_sha256").select(
        F.col("key").alias(key), "keep_id", "group_size", F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")

"""Near-duplicate groups by a multi-index Hamming join over b-bit minhash signatures.

A document's signature has ``SYMBOLS`` values of 16 bits, each the smallest of its word
shingles under another hash; two documents differ in about (1 - similarity) of them.

1. Signatures are split into chunks. By the pigeonhole principle two signatures within the
   distance threshold have a chunk with at most one differing value. Leaving out each value
   of each chunk in turn gives keys of which such a pair shares at least one, so no pair
   under the threshold is missed.
2. All documents of a key are compared with its smallest one, and those far from it with the
   others. Signatures within the threshold form candidate groups.
3. Links are confirmed on the full sets of shingles within each candidate group.

Documents with equal sets are one node throughout. Only as many pairs are given out as hold a
group together. Groups too large for one task are dealt out in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.llm.components import connected_components
from tenantlens.llm.near_duplicates import set_node
from tenantlens.llm.storage import stored
from tenantlens.llm.words import mix, shingle_set, words_of_texts

SYMBOLS, CHUNK = 100, 5
#: Largest distance at which two signatures must have a chunk with at most one difference.
#: Sets with a similarity of 0.8 differ in 20 values on average; more than 39 has odds of 1 to 300,000.
THRESHOLD = 2 * (SYMBOLS // CHUNK) - 1
#: Bytes of signatures or shingles in a block that a task holds.
BLOCK_BYTES = 16_000_000
#: Bits of the filter that tells which sets candidate groups need: 4 MB at most. A fuller filter lets more pass.
FILTER_BITS = 1 << 25

_MULTIPLIERS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of SYMBOLS 16-bit values for each set; sets aren't empty."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    out, product = np.empty((len(sets), SYMBOLS), np.uint16), np.empty_like(values)
    for i, multiplier in enumerate(_MULTIPLIERS):
        np.multiply(values, multiplier, out=product)
        # The least product names a shingle; its low bits are scrambled by its high ones.
        least = np.minimum.reduceat(product, starts)
        out[:, i] = (least ^ (least >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    return out


def chunk_keys(rows: np.ndarray) -> np.ndarray:
    """For each signature the keys of its chunks with one value left out, SYMBOLS in all."""
    chunks = rows.reshape(len(rows), -1, CHUNK).astype(np.uint64)
    at = np.arange(SYMBOLS, dtype=np.uint64).reshape(-1, CHUNK)
    terms = mix(chunks + (at << np.uint64(16)) + np.uint64(1))
    return mix(terms.sum(axis=2, keepdims=True) - terms + at).reshape(len(rows), -1)


def _parts(batches: Iterable[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that a worker holds the sets of few documents at a time."""
    return (batch.slice(at, rows) for batch in batches for at in range(0, len(batch), rows))


def _profiles(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task send one signature
        for batch in _parts(batches):
            sets = [shingle_set(w, width) for w in words_of_texts(batch.column("text").to_pylist())]
            nodes = [set_node(s) if len(s) else None for s in sets]
            new = [i for i, node in enumerate(nodes) if node is not None and node not in seen and not seen.add(node)]
            found: list[bytes | None] = [None] * len(sets)
            if new:
                for i, row in zip(new, signatures([sets[i] for i in new])):
                    found[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(found, pa.binary())], ["key", "n_shingles", "node", "signature"])
    return run


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SYMBOLS)


def _entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        keys = chunk_keys(_matrix(batch.column("signature")))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64).ravel()), pa.array(np.repeat(batch.column("node").to_numpy(), SYMBOLS))], ["key", "node"])


def _near_pivot(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        apart = (_matrix(batch.column("signature")) != _matrix(batch.column("pivot_signature"))).sum(axis=1) if len(batch) else []
        yield pa.RecordBatch.from_arrays([batch.column("pivot"), batch.column("node"), pa.array(np.asarray(apart) <= THRESHOLD, pa.bool_())],
                                         ["pivot", "node", "near"])


class Signatures:
    """Which signatures lie within the threshold of one of them."""

    def __init__(self, payloads: list[bytes]) -> None:
        self.rows = np.frombuffer(b"".join(payloads), np.uint16).reshape(-1, SYMBOLS)

    def similar(self, one: int, others: np.ndarray) -> np.ndarray:
        return (self.rows[others] != self.rows[one]).sum(axis=1) <= THRESHOLD


class Sets:
    """Which full sets have at least ``percent`` of their union in common with one of them."""

    def __init__(self, payloads: list[bytes], percent: int) -> None:
        sets = [np.frombuffer(p, np.uint64) for p in payloads]
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        names, self.ids = np.unique(np.concatenate(sets), return_inverse=True)
        self.ends = np.cumsum(self.sizes)
        self.mark = np.zeros(len(names), bool)
        self.others = None

    def _of(self, i: int) -> np.ndarray:
        return self.ids[self.ends[i] - self.sizes[i]:self.ends[i]]

    def similar(self, one: int, others: np.ndarray) -> np.ndarray:
        if self.others is not others:  # gathered once for all that are compared with the same ones
            self.others, self.flat = others, np.concatenate([self._of(i) for i in others])
            self.starts = np.cumsum(self.sizes[others]) - self.sizes[others]
        mine = self._of(one)
        self.mark[mine] = True
        common = np.add.reduceat(self.mark[self.flat], self.starts, dtype=np.int64)
        self.mark[mine] = False
        return 100 * common >= self.percent * (self.sizes[one] + self.sizes[others] - common)


def spanning_links(count: int, joined: Iterable[int], similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all of ``count`` members that links connect; ``joined`` ones are known to be.

    Each member reached is compared with those not reached yet, which soon are few.
    """
    queue, links = list(joined), []
    rest = np.setdiff1d(np.arange(count), queue)
    while len(rest):
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
            continue
        one = queue.pop()
        found = similar(one, rest)
        if found.any():
            links += [(one, int(i)) for i in rest[found]]
            queue += rest[found].tolist()
            rest = rest[~found]
    return links


def _search(kind: Callable[[list[bytes]], Signatures | Sets]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("group", "low", "high", "node", "joined", "payload"))))
        a, b = [], []
        for _, members in groupby(rows, key=lambda row: row[:3]):
            nodes, joined, payloads = zip(*(row[3:] for row in members))
            if len(nodes) > 1:
                for i, j in spanning_links(len(nodes), [i for i, known in enumerate(joined) if known], kind(payloads).similar):
                    a.append(nodes[i])
                    b.append(nodes[j])
            if len(a) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
                a, b = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


def links_within(members: DataFrame, payloads: DataFrame, kind: Callable[[list[bytes]], Signatures | Sets],
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(a, b): links that hold together what is similar within each group.

    ``members`` has group, node, bytes and ``joined``: members known to be connected with each
    other. Every block of members meets every block of those that aren't joined, so a task
    holds two blocks at most, and no pair of a group is left out.
    """
    blocks = (members.groupBy("group").agg(F.ceil(F.sum("bytes") / block_bytes).alias("blocks"),
                                           F.ceil(F.sum(F.when(~F.col("joined"), F.col("bytes"))) / block_bytes).alias("asking"))
              .where("asking > 0"))
    low, high = (F.pmod(F.xxhash64("node", F.lit(i)), F.col(n)) for i, n in enumerate(("blocks", "asking")))
    zero = F.lit(0).cast("long")
    as_member = F.transform(F.sequence(zero, F.col("asking") - 1), lambda h: F.struct(low.alias("low"), h.alias("high")))
    as_asking = F.transform(F.sequence(zero, F.col("blocks") - 1), lambda b: F.struct(b.alias("low"), high.alias("high")))
    tasks = F.when(F.col("joined"), as_member).otherwise(F.array_union(as_member, as_asking))
    dealt = members.join(blocks, "group").select("group", "node", "joined", F.explode(tasks).alias("task"))
    by = ["group", "low", "high"]
    return (dealt.select("group", "task.low", "task.high", "node", "joined").join(payloads, "node")
            .repartition(*by).sortWithinPartitions(*by).mapInArrow(_search(kind), "a long, b long"))


def candidate_groups(signed: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(node, component) of the nodes with another signature within the threshold, by connected group."""
    entries = signed.mapInArrow(_entries, "key long, node long")
    pivots = entries.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot < last")
    cells = entries.join(pivots.select("key", "pivot"), "key").where("node <> pivot").select("pivot", "node").distinct()
    pivot_signatures = signed.select(F.col("node").alias("pivot"), F.col("signature").alias("pivot_signature"))
    cells = stored(cells.join(signed, "node").join(pivot_signatures, "pivot")
                   .mapInArrow(_near_pivot, "pivot long, node long, near boolean"), "cells")
    # A member far from the pivot may still be near another one.
    unsure = cells.groupBy("pivot").agg(F.count("*").alias("size"), F.min("near").alias("near_all")).where("size > 1 AND NOT near_all")
    members = cells.join(unsure.select("pivot"), "pivot").select(
        F.col("pivot").alias("group"), "node", F.col("near").alias("joined"), F.lit(2 * SYMBOLS).alias("bytes"))
    found = links_within(members, signed.withColumnRenamed("signature", "payload"), Signatures, block_bytes)
    return connected_components(cells.where("near").select(F.col("pivot").alias("a"), F.col("node").alias("b")).union(found))


def _node_filter(nodes: DataFrame) -> np.ndarray:
    """A bitmap of nodes, FILTER_BITS long whatever the input."""
    slots = nodes.select(F.pmod("node", F.lit(FILTER_BITS)).alias("slot"))
    words = slots.groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(slot % 64 AS INT))")).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out.view(np.uint64)


def _wanted_sets(width: int, wanted: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in _parts(batches):
            nodes, sets = [], []
            for words in words_of_texts(batch.column("text").to_pylist()):
                if len(words) and (node := set_node(s := shingle_set(words, width))) not in seen:
                    slot = node % FILTER_BITS
                    if int(wanted[slot >> 6]) >> (slot & 63) & 1:
                        seen.add(node)
                        nodes.append(node)
                        sets.append(s.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], ["node", "payload"])
    return run


def _joined_to_hub(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [bool(Sets([hub, own], percent).similar(0, np.array([1]))[0])
                    for hub, own in zip(batch.column("hub_payload").to_pylist(), batch.column("payload").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("group", "hub", "node", "bytes")), pa.array(near, pa.bool_())],
                                             ["group", "hub", "node", "bytes", "joined"])
    return run


def _confirmed_links(groups: DataFrame, sets: DataFrame, percent: int, block_bytes: int) -> DataFrame:
    """Links of the full sets within each candidate group.

    In a group of more than one block all members are first compared with one of them, so
    that only those not linked with it have to meet all others.
    """
    def kind(payloads: list[bytes]) -> Sets:
        return Sets(payloads, percent)

    members = groups.join(sets.select("node", F.octet_length("payload").alias("bytes")), "node").select(
        F.col("component").alias("group"), "node", "bytes")
    large = stored(members.groupBy("group").agg(F.sum("bytes").alias("all"), F.min_by("node", F.xxhash64("node")).alias("hub"))
                   .where(F.col("all") > block_bytes).select("group", "hub"), "hubs")
    small = members.join(large, "group", "left_anti").withColumn("joined", F.lit(False))
    hubs = large.join(sets.select(F.col("node").alias("hub"), F.col("payload").alias("hub_payload")), "hub")
    compared = stored(members.join(hubs, "group").join(sets, "node").mapInArrow(
        _joined_to_hub(percent), "group long, hub long, node long, bytes int, joined boolean"), "hubs")
    return (links_within(small.unionByName(compared.drop("hub")), sets, kind, block_bytes)
            .union(compared.where("joined").select("hub", "node")))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 2, percent: int = 80,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(key, n_shingles, component_id, kept) for each row of ``docs``.

    Documents link when at least ``percent`` of the union of their sets of ``width``-word
    shingles is common to both; a text with fewer words is one shingle. ``component_id`` is
    the smallest key reachable over links, and the rows with that key are kept. A null or
    wordless text has no shingles, links with nothing and is kept. Null keys sort after all
    others and a group of null keys is kept; repeated rows all appear, other columns aren't
    read, and an empty table gives an empty result. ``percent`` may be 80 or more: below,
    similar sets could have signatures farther apart than the threshold.
    """
    if percent < 80:
        raise ValueError("signatures find pairs of a similarity of 80 percent or more")
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    profiles = stored(texts.mapInArrow(_profiles(width), f"key {kind}, n_shingles long, node long, signature binary"), "profiles")
    signed = stored(profiles.where("signature IS NOT NULL").groupBy("node").agg(F.first("signature").alias("signature")), "signatures")
    groups = candidate_groups(signed, block_bytes)
    sets = stored(texts.select("text").mapInArrow(_wanted_sets(width, _node_filter(groups)), "node long, payload binary"), "shingles")
    sets = sets.groupBy("node").agg(F.first("payload").alias("payload"))
    found = connected_components(_confirmed_links(groups, sets, percent, block_bytes))
    rows = profiles.select("key", "n_shingles", "node")
    labelled = (rows.where("node IS NOT NULL").join(found, "node", "left")
                .select("key", "n_shingles", F.coalesce("component", "node").alias("label")))
    smallest = labelled.groupBy("label").agg(F.min("key").alias("component_id"))
    return (labelled.join(smallest, "label").select("key", "n_shingles", "component_id")
            .union(rows.where("node IS NULL").select("key", "n_shingles", F.col("key").alias("component_id")))
            .withColumn("kept", F.col("key").eqNullSafe(F.col("component_id"))).withColumnRenamed("key", key))

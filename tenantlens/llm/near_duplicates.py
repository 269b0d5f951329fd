"""Groups of near-duplicate documents: an exact set-similarity join on word shingles.

Two documents link when 100 * |A and B| >= percent * |A or B| for their shingle sets. No
link is missed, and no group of copies is expanded into pairs:

1. Each document gives the smallest part of its hash-ordered shingles in which every
   similar document must share a known number of shingles. Documents that share too few
   of these with anyone are done.
2. Documents sharing such a shingle meet in the cell of the smallest of them, its pivot.
   Every similar pair meets in some cell. Members similar to the pivot link to it.
3. Only members that do not link to the pivot can still add something. They search their
   cell for texts reaching the required overlap (T-occurrence search, below), among the
   members that the triangle inequality of the Jaccard distance leaves.
4. Links become components.

Equal sets are one node throughout. Nodes carry the 64-bit hash of their set.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantlens.llm.components import connected_components
from tenantlens.llm.storage import spare_name, stored
from tenantlens.llm.words import mix, shingle_set, words_of_texts

#: Share of a set that similar documents must have in common within their signatures. A
#: larger share makes signatures longer and leaves fewer candidates; results are the same.
SIGNATURE_OVERLAP = 0.15
#: Slots of the filters that tell which shingles are shared and which sets to keep: 4 MB as bits.
#: When more hashes than that come, filters let more pass; results are the same.
FILTER_SLOTS = 1 << 25
#: Shingles that a search task holds at most per side; larger cells are dealt in blocks.
BLOCK_SHINGLES = 4_000_000


def required_overlap(n, percent: int):
    """Shingles that a set of ``n`` shares at least with any similar set: ceil(percent * n / 100)."""
    return -(-percent * n // 100)


def set_node(shingles: np.ndarray) -> int:
    """The 64-bit node of a set: a hash over its sorted shingles."""
    order = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return int(mix(np.sum(mix(shingles + order), keepdims=True, dtype=np.uint64)).view(np.int64)[0])


def _sets(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list, list]]:
    for batch in batches:
        sets = [shingle_set(w, width) for w in words_of_texts(batch.column("text").to_pylist())]
        yield batch, sets, [set_node(s) if len(s) else None for s in sets]


def _signatures(width: int, percent: int):
    def run(batches):
        seen: set[int] = set()  # copies within a task send one signature
        for _, sets, nodes in _sets(batches, width):
            rows = []
            for s, node in zip(sets, nodes):
                if node is not None and node not in seen:
                    seen.add(node)
                    size = len(s) - required_overlap(len(s), percent) + 1 + int(SIGNATURE_OVERLAP * len(s))
                    rows.append((node, len(s), s[:size].view(np.int64)))
            if rows:
                ends = np.cumsum([0, *(len(r[2]) for r in rows)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([r[2] for r in rows])))],
                    ["node", "n", "signature"])
    return run


def _profiles(width: int, wanted: np.ndarray):
    """Each document's set size and node, with the set itself where the filter wants it."""
    def run(batches):
        seen: set[int] = set()
        for batch, sets, nodes in _sets(batches, width):
            kept = []
            for s, node in zip(sets, nodes):
                slot = 0 if node is None else node % FILTER_SLOTS
                keep = node is not None and node not in seen and wanted[slot >> 6] >> np.uint64(slot & 63) & np.uint64(1)
                kept.append(s.tobytes() if keep else None)
                if keep:
                    seen.add(node)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(kept, pa.binary())], ["key", "n_shingles", "node", "shingles"])
    return run


def _marked(wanted: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the int64 ``values`` a filter of ``_slot_filter`` may hold."""
    slot = values % FILTER_SLOTS
    return (wanted[slot >> 6] >> (slot & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def _enough(n: int, percent: int) -> int:
    """Shingles that two similar sets share at least within their signatures, one of them of size ``n``."""
    return 1 + int(SIGNATURE_OVERLAP * required_overlap(n, percent))


def _shared_part(percent: int, shared: np.ndarray):
    """The shared shingles of each signature, if there are enough for a partner."""
    def run(batches):
        for batch in batches:
            nodes, sizes, needs, parts = [], [], [], []
            columns = batch.column("node").to_pylist(), batch.column("n").to_pylist(), batch.column("signature")
            for node, n, signature in zip(*columns):
                values = signature.values.to_numpy()
                part = values[_marked(shared, values)]
                if len(part) >= (need := _enough(n, percent)):
                    nodes.append(node)
                    sizes.append(len(part))
                    needs.append(need)
                    parts.append(part)
            if nodes:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(nodes, sizes), pa.int64()), pa.array(np.repeat(needs, sizes), pa.int64()),
                     pa.array(np.concatenate(parts), pa.int64())], ["node", "need", "shingle"])
    return run


def _pivots(entries: DataFrame) -> DataFrame:
    """(shingle, pivot) of the shingles that several nodes hold; partial sums keep common ones small."""
    return (entries.groupBy("shingle").agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
            .where("pivot < last").select("shingle", "pivot"))


def _candidate_cells(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(pivot, node): nodes that share enough signature shingles with others, by cell."""
    signatures = stored(texts.select("text").mapInArrow(
        _signatures(width, percent), "node long, n long, signature array<long>"), "signatures")
    shared = _slot_filter(_pivots(signatures.select("node", F.explode("signature").alias("shingle"))), "shingle")
    entries = stored(signatures.mapInArrow(_shared_part(percent, shared), "node long, need long, shingle long"), "signatures")
    # The shared shingles of a similar pair lie in at most as many cells as either node has,
    # so they meet in a cell that holds at least an equal part of what each must share.
    by_node = Window.partitionBy("node")
    return (entries.join(_pivots(entries), "shingle").groupBy("pivot", "node", "need").agg(F.count("*").alias("here"))
            .withColumn("cells", F.count("*").over(by_node)).withColumn("all", F.sum("here").over(by_node))
            .where("all >= need AND here * cells >= need").select("pivot", "node"))


def _slot_filter(rows: DataFrame, column: str) -> np.ndarray:
    """A bitmap of the hashes in ``column``, at most FILTER_SLOTS bits whatever the input."""
    slot = F.pmod(F.col(column), F.lit(FILTER_SLOTS))
    words = (rows.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, CAST(slot % 64 AS INT))")).alias("bits")).toArrow())
    out = np.zeros(FILTER_SLOTS // 64, np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out.view(np.uint64)


def _common(batches):
    """The overlap of each member's set with its pivot's."""
    for batch in batches:
        overlap = [len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
                   for a, b in zip(batch.column("shingles").to_pylist(), batch.column("pivot_shingles").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("pivot"), batch.column("node"), batch.column("n"), batch.column("pivot_n"),
             pa.array(overlap, pa.int64())], ["pivot", "node", "n", "pivot_n", "common"])


def similar_sets(sets: list[np.ndarray], queries: Iterable[int], percent: int) -> Iterator[tuple[int, int]]:
    """T-occurrence search: (query, other) for each query and each other set similar to it.

    ``sets`` are sorted distinct hashes. Inverted lists say which sets hold a shingle. A
    similar set occurs on at least T of a query's lists. The longest lists, fewer than T,
    are set aside; the others are merged by counting, and sets that can still reach T are
    probed for the long lists' shingles by binary search.
    """
    sizes = np.array([len(s) for s in sets])
    shingles = np.concatenate(sets)
    holder = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, holder = shingles[order], holder[order]
    first = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
    keys, lengths = shingles[first], np.diff(np.append(first, len(shingles)))
    for q in queries:
        mine = np.searchsorted(keys, sets[q])
        need = required_overlap(len(sets[q]), percent)
        by_length = mine[np.argsort(lengths[mine], kind="stable")]
        aside = min(need - 1, int(need / (0.0085 * np.log2(lengths[by_length[-1]] + 1) + 1)))
        short, long = by_length[:len(mine) - aside], by_length[len(mine) - aside:]
        reach = lengths[short]
        steps = np.arange(reach.sum()) - np.repeat(np.cumsum(reach) - reach, reach)
        found = np.bincount(holder[np.repeat(first[short], reach) + steps], minlength=len(sets))
        long_keys = keys[long]
        for other in np.flatnonzero(found >= need - aside):
            if other == q or sizes[other] * 100 < percent * sizes[q] or sizes[q] * 100 < percent * sizes[other]:
                continue
            at = np.minimum(np.searchsorted(sets[other], long_keys), sizes[other] - 1)
            common = found[other] + np.count_nonzero(sets[other][at] == long_keys)
            if 100 * common >= percent * (sizes[q] + sizes[other] - common):
                yield q, int(other)


def _forest(pairs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The pairs that connect something new: as few as keep the same groups together."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = x = above.get(up, up)
        return x

    kept = []
    for a, b in pairs:
        if (x := top(a)) != (y := top(b)):
            above[x] = y
            kept.append((a, b))
    return kept


def _search(percent: int):
    def rows(batches):
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("pivot", "low", "high", "node", "outside", "shingles")))

    def run(batches):
        for _, group in groupby(rows(batches), key=lambda r: r[:3]):
            members = list(group)
            sets = [np.frombuffer(m[5], np.uint64) for m in members]
            found = _forest(similar_sets(sets, [i for i, m in enumerate(members) if m[4]], percent))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([members[i][3] for i, _ in found], pa.int64()),
                     pa.array([members[j][3] for _, j in found], pa.int64())], ["a", "b"])
    return run


def _links(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect every group of similar sets: (a, b)."""
    pivots = sets.select(F.col("node").alias("pivot"), F.col("n").alias("pivot_n"),
                         F.col("shingles").alias("pivot_shingles"))
    members = stored(cells.join(sets, "node").join(pivots, "pivot").mapInArrow(
        _common, "pivot long, node long, n long, pivot_n long, common long")
        .withColumn("distance", 1 - F.col("common") / (F.col("n") + F.col("pivot_n") - F.col("common")))
        .withColumn("outside", F.expr(f"100 * common < {percent} * (n + pivot_n - common)")), "cells")
    reach = 1 - percent / 100 + 1e-9
    nearest = members.where("outside").groupBy("pivot").agg(F.min("distance").alias("nearest"))
    # Stored, so that the join ends here and Spark may split the cell of a common pivot.
    open_members = stored(members.join(nearest, "pivot").where(F.col("distance") >= F.col("nearest") - reach)
                          .select("pivot", "node", "n", "outside"), "cells")
    blocks = (open_members.groupBy("pivot").agg(F.sum("n").alias("total"), F.count("*").alias("rows"))
              .where("rows > 1").select("pivot", F.ceil(F.col("total") / BLOCK_SHINGLES).alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = (open_members.join(blocks, "pivot").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("pivot", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "node", "outside"))
    by = ["pivot", "low", "high"]
    found = (dealt.join(sets.select("node", "shingles"), "node").repartition(*by).sortWithinPartitions(*by)
             .mapInArrow(_search(percent), "a long, b long"))
    return members.where("NOT outside").select(F.col("pivot").alias("a"), F.col("node").alias("b")).union(found)


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                          percent: int = 75) -> DataFrame:
    """(key, n_shingles, component_id) for each row of ``docs``.

    ``n_shingles`` is the number of distinct ``width``-word shingles of the whole text; a
    text with fewer words is one shingle. ``component_id`` is the smallest key reachable
    over links, the row's own included. A null or wordless text has no shingles and links
    with nothing. Null keys sort after all others, repeated rows all appear, and an empty
    table gives an empty result. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    cells = stored(_candidate_cells(texts, width, percent), "cells")
    wanted = _slot_filter(cells.select(F.explode(F.array("pivot", "node")).alias("node")), "node")
    profiles = stored(texts.mapInArrow(_profiles(width, wanted),
                                       f"key {kind}, n_shingles long, node long, shingles binary"), "shingles")
    sets = (profiles.where("shingles IS NOT NULL").groupBy("node")
            .agg(F.first("n_shingles").alias("n"), F.first("shingles").alias("shingles")))
    groups = connected_components(_links(cells, sets, percent))
    rows = profiles.select("key", "n_shingles", "node")
    labelled = (rows.where("node IS NOT NULL").join(groups, "node", "left")
                .select("key", "n_shingles", F.coalesce("component", "node").alias("label")))
    smallest = labelled.groupBy("label").agg(F.min("key").alias("component_id"))
    return (labelled.join(smallest, "label").select("key", "n_shingles", "component_id")
            .union(rows.where("node IS NULL").select("key", "n_shingles", F.col("key").alias("component_id")))
            .withColumnRenamed("key", key))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", broadcast_rows: int = 500_000,
                            **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest key.

    A null key comes last. Rows that repeat both key and text are one document here; remove
    exact duplicates first. The list of dropped rows is broadcast only when it was counted
    to have at most ``broadcast_rows`` rows of 8 bytes.
    """
    row = F.xxhash64(key, text)
    keyed = docs.select(F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), row.alias("row")).alias("key"),
                        F.col(text).alias("text"))
    dropped = stored(near_duplicate_groups(keyed, "key", "text", **options)
                     .where("key <> component_id").select(F.col("key.row").alias("row")), "dropped")
    mark = spare_name(docs, "row")
    dropped = dropped.withColumnRenamed("row", mark)
    side = F.broadcast(dropped) if dropped.count() <= broadcast_rows else dropped
    return docs.withColumn(mark, row).join(side, mark, "left_anti").select(*docs.columns)

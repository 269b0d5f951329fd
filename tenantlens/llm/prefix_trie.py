"""The prefix trie of conversations, with totals of every subtree by centroid decomposition.

A node stands for a sequence of first turns that one or more conversations share. Nodes carry
two 64-bit hashes of their sequence, so no text is shuffled.

Subtree totals are added up along a centroid decomposition of the parent edges below the root:
in each component the centroid, the deepest node with at least half of it beneath, leaves; what
it carried is added to the nodes between it and the component's top; its children's subtrees
and the rest are components of their own. So a component at least halves each time, however
deep the conversations are. Large components are split by Spark, all at once in each pass;
components small enough for a task are finished there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantlens.llm.digests import EMPTY_SHA256, ordered_sha256
from tenantlens.llm.storage import stored

#: Nodes of a component that one task finishes.
COMPONENT_NODES = 20_000
#: Conversation ids that share so many consecutive numbers are joined to one string.
ID_RANGE = 10_000


def turn_hashes(conversations: DataFrame) -> DataFrame:
    """(conv_id, position, a, b, bytes): two hashes of each turn and the size of its text.

    Positions count from 1 by turn number, null first; turns of equal number are ordered by
    their hashes. Null roles and texts count as empty; rows without conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"),
        F.xxhash64(text, F.lit(1), role).alias("b"), F.octet_length(text).cast("long").alias("bytes"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    return rows.select("conv_id", F.row_number().over(order).alias("position"), "a", "b", "bytes")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn as the last of a prefix: its node, those before and after it, and the first."""
    by_turn = Window.partitionBy("conv_id").orderBy("position")
    upto = by_turn.rowsBetween(Window.unboundedPreceding, 0)
    return (turns.withColumn("depth", F.row_number().over(by_turn).cast("long"))
            .withColumn("node", F.struct(F.expr("bit_xor(xxhash64(a, b, depth))").over(upto).alias("a"),
                                         F.expr("bit_xor(xxhash64(depth, b, a))").over(upto).alias("b")))
            .withColumn("parent", F.lag("node").over(by_turn)).withColumn("next", F.lead("node").over(by_turn))
            .withColumn("top", F.first("node").over(upto))
            .withColumn("left", F.count("*").over(Window.partitionBy("conv_id")) - F.col("depth") + 1)
            .select("conv_id", "depth", "node", "parent", "next", "top", "left", "bytes"))


def _nodes(prefixes: DataFrame) -> DataFrame:
    """One row per node below the root, named by its smallest conversation and its depth.

    ``leaf`` is 1 where no conversation goes on, ``saved`` what sharing the last turn saves,
    ``weight`` the number of turns in the subtree, each counted once for every conversation.
    """
    return prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("top").alias("top"), F.count("*").alias("n_convs"), F.sum("left").alias("weight"),
        (1 - F.max(F.col("next").isNotNull().cast("long"))).alias("leaf"),
        ((F.count("*") - 1) * F.first("bytes")).alias("saved"))


def centroid_totals(parents: list[int], values: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """For each node of one tree the sums of ``values`` over its subtree.

    Parents come before their children; the parent of the first node is -1.
    """
    leaves, saved = [0] * len(parents), [0] * len(parents)
    size = [0] * len(parents)
    inside = [-1] * len(parents)  # the component each node is in, by number
    components, number = [list(range(len(parents)))], 0
    while components:
        nodes = components.pop()
        number += 1
        for v in nodes:
            inside[v], size[v] = number, 1
        for v in reversed(nodes[1:]):
            if parents[v] >= 0 and inside[parents[v]] == number:
                size[parents[v]] += size[v]
        centroid = next(v for v in reversed(nodes) if 2 * size[v] >= len(nodes))
        below = {centroid: None}  # each node beneath with the centroid's child above it
        for v in nodes:
            if parents[v] in below:
                below[v] = v if parents[v] == centroid else below[parents[v]]
        total = sum(values[v][0] for v in below), sum(values[v][1] for v in below)
        v = centroid
        while v >= 0 and inside[v] == number:
            leaves[v] += total[0]
            saved[v] += total[1]
            v = parents[v]
        parts: dict[int | None, list[int]] = {}
        for v in nodes:
            if v != centroid:
                parts.setdefault(below.get(v), []).append(v)
        components += parts.values()
    return list(zip(leaves, saved))


def _finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals within small components; rows come by component and depth."""
    columns = ("part", "node", "parent", "leaf", "saved", "got_leaves", "got_saved")
    rows = (row for batch in batches for row in zip(*(_keys(batch.column(c)) for c in columns)))
    out: list[tuple] = []
    for _, members in groupby(rows, key=lambda row: row[0]):
        nodes = list(members)
        at = {row[1]: i for i, row in enumerate(nodes)}
        sums = centroid_totals([at.get(row[2], -1) for row in nodes], [row[3:5] for row in nodes])
        out += [(*row[1], leaves + row[5], saved + row[6]) for row, (leaves, saved) in zip(nodes, sums)]
        if len(out) >= 10_000:
            yield _totals(out)
            out = []
    if out:
        yield _totals(out)


def _keys(column: pa.Array) -> Iterable:
    """Python values, with nodes as pairs."""
    if not pa.types.is_struct(column.type):
        return column.to_pylist()
    return zip(column.field(0).to_pylist(), column.field(1).to_pylist())


def _totals(rows: list[tuple]) -> pa.RecordBatch:
    a, b, leaves, saved = (pa.array(c, pa.int64()) for c in zip(*rows))
    return pa.RecordBatch.from_arrays([pa.StructArray.from_arrays([a, b], ["a", "b"]), leaves, saved],
                                      ["node", "n_leaves", "saved_tokens"])


def _split(parts: DataFrame, prefixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Take the centroid out of every component: (the nodes in their new components, totals of the centroids).

    What lies beneath a centroid shows in the conversation that names a node: its prefix of the
    centroid's depth is the centroid, and the prefix after that is the new component's top.
    """
    rest = F.col("weight") - F.col("got_weight")
    tops = parts.groupBy("part").agg(F.max(rest).alias("whole"), F.min("depth").alias("top_depth"))
    centroids = stored(parts.join(tops, "part").where(2 * rest >= F.col("whole")).groupBy("part").agg(
        F.min_by(F.struct("node", "conv_id", "depth", rest.alias("rest")), rest).alias("c"),
        F.first("top_depth").alias("top_depth")), "trie")
    here = prefixes.select("conv_id", F.col("depth").alias("at"), F.col("node").alias("same"), "next")
    marked = stored(
        parts.join(centroids.select("part", F.col("c.node").alias("centroid"), F.col("c.depth").alias("at")), "part")
        .join(here, ["conv_id", "at"], "left")
        .withColumn("beneath", F.col("same").eqNullSafe(F.col("centroid")) & (F.col("depth") >= F.col("at"))), "trie")
    carried = marked.where("beneath").groupBy("part").agg(F.sum("leaf").alias("add_leaves"), F.sum("saved").alias("add_saved"))
    path = (centroids.join(carried, "part").select("c.*", "top_depth", "add_leaves", "add_saved")
            .select("conv_id", F.col("depth").alias("at"), "top_depth", F.col("rest").alias("add_weight"), "add_leaves", "add_saved")
            .join(prefixes.select("conv_id", "depth", "node"), "conv_id").where("depth BETWEEN top_depth AND at")
            .select("node", "add_weight", "add_leaves", "add_saved"))
    added = marked.join(path, "node", "left")
    for kind in ("weight", "leaves", "saved"):
        added = added.withColumn(f"got_{kind}", F.col(f"got_{kind}") + F.coalesce(f"add_{kind}", F.lit(0)))
    added = stored(added.withColumn("part", F.when(F.col("beneath"), F.col("next")).otherwise(F.col("part"))), "trie")
    return (added.where("node <> centroid").select(*parts.columns),
            added.where("node = centroid").select("node", F.col("got_leaves").alias("n_leaves"), F.col("got_saved").alias("saved_tokens")))


def subtree_totals(nodes: DataFrame, prefixes: DataFrame, component_nodes: int = COMPONENT_NODES) -> DataFrame:
    """(node, n_leaves, saved_tokens): ``leaf`` and ``saved`` summed over the subtree of each node."""
    parts = nodes.select("node", "parent", "conv_id", "depth", "weight", "leaf", "saved", F.col("top").alias("part"),
                         *(F.lit(0).cast("long").alias(f"got_{kind}") for kind in ("weight", "leaves", "saved")))
    small, totals = [], []
    while True:
        large = parts.groupBy("part").count().where(F.col("count") > component_nodes).select("part")
        if large.isEmpty():
            break
        small.append(parts.join(large, "part", "left_anti"))
        parts, done = _split(parts.join(large, "part", "left_semi"), prefixes)
        totals.append(done)
    parts = reduce(DataFrame.unionByName, small, parts).repartition("part").sortWithinPartitions("part", "depth")
    return reduce(DataFrame.unionByName, totals, parts.mapInArrow(
        _finish, "node struct<a: bigint, b: bigint>, n_leaves long, saved_tokens long"))


def _ids(ends: DataFrame) -> DataFrame:
    """(key, sha256) of the ascending ids of each ``key``, joined by commas.

    Ids of a range are joined first, so that a node where very many conversations end is
    read as a few long strings.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    return ordered_sha256(ends.groupBy("key", F.floor(F.col("conv_id") / ID_RANGE).alias("place")).agg(ids.alias("value")), ",")


def prefix_trie(turns: DataFrame, turnless: DataFrame | None = None, component_nodes: int = COMPONENT_NODES) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one (the root) included.

    ``turns`` are rows of ``turn_hashes``; ``turnless`` lists the conv_id of conversations
    without turns, which belong to the root only. A node has the smallest ``conv_id`` of the
    conversations that start with it, its ``depth``, ``parent_conv_id`` (null at the root),
    ``n_convs``, ``n_children``, and over its subtree ``n_leaves`` and ``saved_tokens``: the
    text bytes that storing shared turns once saves. ``ends_sha256`` is the digest of the ids
    of the conversations that end at the node. Without any conversation there is no node.
    """
    prefixes = stored(_prefixes(turns), "trie")
    nodes = stored(_nodes(prefixes), "trie")
    if turnless is None:
        turnless = prefixes.select("conv_id").limit(0)
    turnless = turnless.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    everyone = prefixes.where("depth = 1").select("conv_id").union(turnless).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    root_id = everyone.first().conv_id
    names = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = (nodes.where("depth > 1").join(names, "parent")
             .unionByName(nodes.where("depth = 1").withColumn("parent_conv_id", F.lit(root_id).cast("long"))))
    children = nodes.where("depth > 1").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    ends = _ids(prefixes.where("next IS NULL").select(F.col("node").alias("key"), "conv_id")).withColumnRenamed("key", "node")
    none = F.lit(EMPTY_SHA256)
    below = (named.join(subtree_totals(nodes, prefixes, component_nodes), "node").join(children, "node", "left").join(ends, "node", "left")
             .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                     "n_leaves", "saved_tokens", F.coalesce("sha256", none).alias("ends_sha256")))
    sums = nodes.agg(F.count(F.when(F.col("depth") == 1, 1)).alias("n_children"), F.sum("leaf").alias("leaves"),
                     F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens"))
    at_root = _ids(turnless.select(F.lit(0).alias("key"), "conv_id")).select("sha256")
    root = (everyone.where("n_convs > 0").crossJoin(sums).join(at_root, F.lit(True), "left")
            .select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs",
                    "n_children", F.coalesce("leaves", F.lit(1)).alias("n_leaves"), "saved_tokens",
                    F.coalesce("sha256", none).alias("ends_sha256")))
    return below.union(root)

"""Mix overlapping sources to target weights at the lowest repetition.

Documents are aggregated by the set of sources they belong to. A min-cost flow then routes
the words of each such pattern to the quotas of its sources. Using a pattern's words once
costs less than a second time, and so on: a convex cost, so repetition is spread as thinly
as the quotas allow. What a pattern must deliver becomes a number of full passes and a cut
in a seeded order of its documents. Only overlapping patterns, and those that share a source
with them, reach the driver: one row each.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantlens.llm.storage import small_side, spare_name, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Overlapping membership patterns that the flow is solved for.
FLOW_PATTERNS = 100_000
_BUCKET_BITS = 12


def _in_order(sources: DataFrame) -> DataFrame:
    """``sources`` with ``number``: each row's place by code point from 0, null last.

    Ranges are numbered apart and shifted by the rows before them, so no task sorts all rows.
    """
    ranges = stored(sources.orderBy(F.col("source").asc_nulls_last()).withColumn("range", F.spark_partition_id()), "mixing")
    before = F.sum("count").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.groupBy("range").count().select("range", F.coalesce(before, F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(F.col("source").asc_nulls_last()))
    return ranges.withColumn("within", within).join(F.broadcast(starts), "range").select(
        "source", "size", (F.col("start") + F.col("within") - 1).alias("number"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0, ceiling: float = 3) -> DataFrame:
    """(source, size, target): the words wanted from each (source, size).

    Sources in code-point order, null last, take the weights in turn and divide ``share``
    of all words. No target exceeds ``ceiling`` times its source's size; the excess goes
    to the others by weight until no target is above. Each round of that is one aggregation.
    """
    turn = (F.col("number") % len(weights)).cast("int")
    ranked = stored(_in_order(sizes).withColumn("turn", turn).withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1)), "mixing")
    unit, full = 0.0, -1
    while True:
        above = F.lit(unit) * F.col("weight") > ceiling * F.col("size")
        rows = ranked.groupBy("turn", above.alias("above")).agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()
        if full == (full := sum(r.n for r in rows if r.above)):
            break
        left = share * sum(r["size"] for r in rows) - ceiling * sum(r["size"] for r in rows if r.above)
        free = sum(weights[r.turn] * r.n for r in rows if not r.above)
        if not free:
            break
        unit = left / free
    return ranked.select("source", "size", F.when(above, (ceiling * F.col("size")).cast("double"))
                         .otherwise(F.lit(unit) * F.col("weight")).alias("target"))


def route(words: Mapping[tuple, int], quotas: Mapping[str | None, float], passes: int = 3) -> dict[tuple, int]:
    """Min-cost flow: how many words each pattern (a tuple of sources) delivers.

    Costs lie on the patterns alone and rise with each pass, so filling quotas pass by
    pass along augmenting paths gives a cheapest flow of the largest size.
    """
    left = {s: round(q) for s, q in quotas.items()}
    flow = {p: dict.fromkeys(p, 0) for p in words}
    users: dict = {s: [] for s in left}
    for p in words:
        for s in p:
            users[s].append(p)
    dead: set = set()  # what a search without result reached never gets a way to a quota again
    for _ in range(passes):
        for start, room in words.items():
            while room > 0 and ("p", start) not in dead:
                came, queue, end = {("p", start): None}, deque([("p", start)]), None
                while queue and end is None:
                    kind, at = here = queue.popleft()
                    steps = [("s", s) for s in at] if kind == "p" else [("p", p) for p in users[at] if flow[p][at] > 0]
                    for step in steps:
                        if step not in came and step not in dead:
                            came[step] = here
                            queue.append(step)
                            if step[0] == "s" and left[step[1]] > 0:
                                end = step
                                break
                if end is None:
                    dead.update(came)
                    break
                path = [end]
                while came[path[-1]]:
                    path.append(came[path[-1]])
                path.reverse()
                back = [flow[p][s] for (_, s), (_, p) in zip(path[1::2], path[2::2])]
                amount = min(room, left[end[1]], *back) if back else min(room, left[end[1]])
                for (_, p), (_, s) in zip(path[::2], path[1::2]):
                    flow[p][s] += amount
                for (_, s), (_, p) in zip(path[1::2], path[2::2]):
                    flow[p][s] -= amount
                left[end[1]] -= amount
                room -= amount
    return {p: sum(f.values()) for p, f in flow.items()}


def _order(key: str, text: str, seed: int) -> Column:
    """A document's place in the seeded order, from 0 to 2**63 - 1."""
    return F.xxhash64(F.lit(seed), F.col(key), F.col(text)).bitwiseAND(F.lit((1 << 63) - 1))


def _cuts(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """(pattern, cut): up to which place in the order documents are taken once more.

    Bucket sums find the bucket in which a pattern's rest ends, and only that bucket is
    ordered row by row. The last document is taken when that comes nearer to the rest.
    """
    bucket = F.shiftright("place", 63 - _BUCKET_BITS)
    before = F.coalesce(F.sum("words").over(Window.partitionBy("pattern").orderBy("bucket")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    edge = (sized.groupBy("pattern", bucket.alias("bucket")).agg(F.sum("words").alias("words"))
            .withColumn("before", before).join(small_side(wanted), "pattern")
            .where("rest > before AND rest <= before + words").select("pattern", "bucket", "before", "rest"))
    running = F.sum("words").over(Window.partitionBy("pattern").orderBy("place"))
    floor = F.shiftleft(F.col("bucket"), 63 - _BUCKET_BITS) - 1
    return (sized.withColumn("bucket", bucket).join(small_side(stored(edge, "mixing")), ["pattern", "bucket"])
            .withColumn("half", F.col("before") + running - F.col("words") / 2)
            .groupBy("pattern").agg(F.coalesce(F.max(F.when(F.col("half") <= F.col("rest"), F.col("place"))),
                                               F.min(floor)).alias("cut")))


def _deliveries(patterns: DataFrame, targets: DataFrame, passes: int) -> DataFrame:
    """(pattern, words, flow): how many words each pattern delivers.

    A source that shares no document with others fills its target alone. The flow decides
    for the overlapping patterns and all that share a source with them.
    """
    overlapping = patterns.where(F.size("sources") > 1).collect()
    alone = patterns.where(F.size("sources") == 1).withColumn("source", F.col("sources")[0])
    wanted = targets.select(F.col("source").alias("of"), "target")
    alone = stored(alone.join(small_side(wanted), F.col("source").eqNullSafe(F.col("of"))), "mixing")
    own = F.least(F.bround("target").cast("long"), passes * F.col("words"))
    if not overlapping:
        return alone.select("pattern", "words", own.alias("flow"))
    spark = patterns.sparkSession
    shared = spark.createDataFrame([(s,) for s in {s for r in overlapping for s in r.sources}], "shared string")
    here = F.col("source").eqNullSafe(F.col("shared"))
    quotas = {r.source: r.target for r in targets.join(F.broadcast(shared), here, "left_semi").collect()}
    rows = [*overlapping, *alone.join(F.broadcast(shared), here, "left_semi").collect()]
    flow = route({tuple(r.sources): r.words for r in rows}, quotas, passes)
    routed = spark.createDataFrame([(r.pattern, r.words, flow[tuple(r.sources)]) for r in rows], "pattern string, words long, flow long")
    return alone.join(F.broadcast(shared), here, "left_anti").select("pattern", "words", own.alias("flow")).union(routed)


def mixing_plan(docs: DataFrame, key: str = "doc_id", text: str = "text", sources: Column | None = None,
                weights: Sequence[float] = (5, 2, 1), share: float = 1.0, passes: int = 3,
                seed: int = 17, most_patterns: int = FLOW_PATTERNS) -> tuple[DataFrame, DataFrame]:
    """Decide how often each document is used.

    ``sources`` is an array column with the sources a document belongs to; by default its
    ``source`` alone. Returns the measured documents (key, pattern, place, words, sources)
    and the plan (pattern, passes, cut, source_size, target), a row for each pattern; size
    and target are sums over its sources. A document is used ``passes`` times, and once
    more when its place is at most ``cut``. Null texts have no words. Rows that repeat key
    and text share a place and are taken together.

    There may be any number of sources. Of the patterns with several, the ``most_patterns``
    with the most words are routed by the flow; documents of smaller ones are used like
    those of one of their sources.
    """
    member = F.array("source") if sources is None else F.array_sort(F.array_distinct(sources))
    sized = stored(docs.select(
        F.col(key).alias("key"), member.alias("sources"), _order(key, text, seed).alias("place"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("words"),
    ).withColumn("pattern", F.to_json("sources")), "mixing")
    patterns = stored(sized.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("words").alias("words")), "mixing")
    targets = stored(source_targets(patterns.select(F.explode("sources").alias("source"), "words").groupBy("source")
                                    .agg(F.sum("words").alias("size")), weights, share, passes), "mixing")
    large = (patterns.where(F.size("sources") > 1).orderBy(F.desc("words"), "pattern").limit(most_patterns)
             .select("pattern", F.lit(True).alias("routed")))
    one = F.array(F.element_at("sources", (F.pmod(F.xxhash64("pattern"), F.size("sources")) + 1).cast("int")))
    used_as = stored(patterns.join(F.broadcast(large), "pattern", "left").withColumn(
        "as_sources", F.when((F.size("sources") > 1) & F.col("routed").isNull(), one).otherwise(F.col("sources")))
        .withColumn("used_as", F.to_json("as_sources")), "mixing")
    merged = used_as.groupBy(F.col("used_as").alias("pattern")).agg(F.first("as_sources").alias("sources"), F.sum("words").alias("words"))
    flow = _deliveries(merged, targets, passes)
    wanted = stored(flow.where("words > 0").select(F.col("pattern").alias("used_as"), F.expr("flow div words").alias("passes"),
                                                   (F.col("flow") % F.col("words")).alias("rest")), "mixing")
    places = sized.select("pattern", "place", "words").join(small_side(used_as.select("pattern", "used_as")), "pattern").drop("pattern")
    cuts = stored(_cuts(places.withColumnRenamed("used_as", "pattern"),
                        wanted.where("rest > 0").select(F.col("used_as").alias("pattern"), "rest")), "mixing")
    sums = (used_as.select("pattern", F.explode("sources").alias("source"))
            .join(small_side(targets.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
            .groupBy("pattern").agg(F.sum("size").alias("source_size"), F.sum("target").alias("target")))
    plan = (used_as.join(sums, "pattern", "left").join(wanted, "used_as", "left")
            .join(cuts.withColumnRenamed("pattern", "used_as"), "used_as", "left"))
    return sized, stored(plan.select(
        "pattern", F.coalesce("passes", F.lit(0)).alias("passes"), F.coalesce("cut", F.lit(-1)).alias("cut"),
        F.coalesce("source_size", F.lit(0)).alias("source_size"), F.coalesce("target", F.lit(0.0)).alias("target")), "mixing")


def _uses(place: Column) -> Column:
    return F.col("passes") + (place <= F.col("cut")).cast("long")


def mixing_report(docs: DataFrame, **options) -> DataFrame:
    """(key, size, source_size, target, taken) for each document; ``taken`` counts repeats."""
    sized, plan = mixing_plan(docs, **options)
    return sized.join(small_side(plan), "pattern").select(
        F.col("key").alias(options.get("key", "doc_id")), F.col("words").alias("size"), "source_size", "target",
        (F.col("words") * _uses(F.col("place"))).alias("taken"))


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", sources: Column | None = None,
                    seed: int = 17, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is used."""
    _, plan = mixing_plan(docs, key, text, sources, seed=seed, **options)
    member = F.array("source") if sources is None else F.array_sort(F.array_distinct(sources))
    pattern, place, uses = (spare_name(docs, n) for n in ("pattern", "place", "uses"))
    plan = plan.select(F.col("pattern").alias(pattern), F.struct("passes", "cut").alias(uses))
    repeat = F.col(f"{uses}.passes") + (F.col(place) <= F.col(f"{uses}.cut")).cast("long")
    return (docs.withColumn(pattern, F.to_json(member)).withColumn(place, _order(key, text, seed))
            .join(small_side(plan), pattern).withColumn(uses, F.explode(F.array_repeat(F.lit(1), repeat.cast("int"))))
            .select(*docs.columns))

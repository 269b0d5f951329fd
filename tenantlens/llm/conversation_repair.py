"""Repair of conversations that break the turn-taking grammar: generalised LR parsing with edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn: ``(s?(ua)+)?`` over the initials of the roles. Each turn is kept (cost 0),
given another role (2) or deleted (3), and empty user or assistant turns may be inserted
anywhere (2 each). Blank turns and repeats of an earlier turn must be deleted; a turn whose
text breaks off adds 1 unless it is deleted.

The parser reads the turns in order and holds a stack of symbols for each way to have repaired
them so far. Ways whose stacks have the same top accept the same continuations, so they are
merged and only the least by (cost, audit) stays. The audit is the initials of the edits
(Keep, Rerole, Delete, Insert) in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantlens.llm.digests import EMPTY_SHA256, ordered_sha256
from tenantlens.llm.storage import stored

SPACES = " \t\n\x0b\x0c\r"
RIGHT_PAIRS = ("su", "ua", "au")
DELETE, INSERT, REROLE, BREAKS_OFF = 3, 2, 2, 1
#: Which role may follow a stack with this top; ``p`` stands for finished pairs.
FOLLOWS = {"": "su", "s": "u", "u": "a", "p": "u"}
#: Inserts in a row that can be of use: more of them only add further empty pairs.
MOST_INSERTS = 2


def shift(stack: str, role: str) -> str | None:
    """The stack after a turn with this initial, reduced; None where the grammar has no such turn."""
    if not role or role not in FOLLOWS[stack[-1:]]:
        return None
    stack += role
    if stack.endswith("ua"):  # pair: user assistant
        stack = stack[:-2] + "p"
    return stack[:-1] if stack.endswith("pp") else stack  # pairs: pairs pair


def with_inserts(stack: str) -> Iterator[tuple[int, str]]:
    """(inserted turns, stack) for the stack itself and after inserting turns."""
    reached = [stack]
    for inserts in range(MOST_INSERTS + 1):
        yield from ((inserts, s) for s in reached)
        reached = [new for s in reached for role in "ua" if (new := shift(s, role)) is not None]


@lru_cache(maxsize=10_000)
def moves(stack: str, role: str, must_go: bool, breaks_off: bool) -> tuple[tuple[int, str, str], ...]:
    """The cheapest (cost, edits, new stack) for each new top that one more turn can lead to."""
    found = [(DELETE, "D", stack)]
    if not must_go:
        for inserts, reached in with_inserts(stack):
            for edit, cost, roles in (("K", 0, (role,)), ("R", REROLE, ("u", "a"))):
                found += [(inserts * INSERT + cost + breaks_off * BREAKS_OFF, "I" * inserts + edit, new)
                          for r in roles if (new := shift(reached, r)) is not None]
    best: dict[str, tuple[int, str, str]] = {}
    for move in found:
        top = move[2][-1:]
        best[top] = min(best.get(top, move), move)
    return tuple(best.values())


def cheapest_repair(turns: Iterable[tuple[str, bool, bool]]) -> tuple[int, str, bool]:
    """(cost, audit, whether a system turn leads) of the best repair of one conversation.

    A turn is (initial of its role, must be deleted, breaks off). Of equally cheap repairs
    the one with the least audit by ASCII wins. Audits over the same turns, each ending with
    the edit of a turn, are never beginnings of each other; so their order can be kept as a
    rank, and edits as links, instead of comparing and copying whole audits.
    """
    tops = [(0, 0, "", (None, ""))]  # cost, rank of the audit, stack, (audit before, last edits)
    for role, must_go, breaks_off in turns:
        best: dict[str, tuple] = {}
        for cost, rank, stack, audit in tops:
            for more, edits, new in moves(stack, role, must_go, breaks_off):
                way = (cost + more, rank, edits, new, audit)
                if new[-1:] not in best or way[:3] < best[new[-1:]][:3]:
                    best[new[-1:]] = way
        order = {by: i for i, by in enumerate(sorted({way[1:3] for way in best.values()}))}
        tops = [(cost, order[rank, edits], new, (audit, edits)) for cost, rank, edits, new, audit in best.values()]
    cost, _, edits, stack, audit = min(
        (cost + inserts * INSERT, rank, "I" * inserts, end, audit) for cost, rank, stack, audit in tops
        for inserts, end in with_inserts(stack) if end[-1:] in ("", "p"))
    parts = [edits]
    while audit is not None:
        audit, edits = audit
        parts.append(edits)
    return cost, "".join(reversed(parts)), stack.startswith("s")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, turn, role, text, fault) with positions from 1 in the order of turns.

    Null turns come first; turns of equal number are ordered by role and text. ``fault`` is the
    first that applies of 'blank', 'duplicate' (role and text were there before), 'truncated'
    (the last visible character is none of . ! ?), else null.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    visible = F.rtrim("text", F.lit(SPACES))
    return (rows.where("conv_id IS NOT NULL").repartition("conv_id")
            .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(order[0])))
            .withColumn("position", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)))
            .withColumn("fault", F.when(visible == "", "blank").when(F.col("copy") > 1, "duplicate")
                        .when(~F.substring(visible, -1, 1).isin(".", "!", "?"), "truncated"))
            .select("conv_id", "position", "turn", "role", "text", "fault"))


PLAN = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
                  ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
                  ("has_system", pa.bool_())])


class _Counts:
    """Passes turns on to the parser and counts their faults on the way."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.numbers = 0
        self.first: int | None = None
        self.last: int | None = None

    def of(self, rows: Iterable[tuple]) -> Iterator[tuple[str, bool, bool]]:
        before = None
        for _, turn, role, fault in rows:
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.numbers += 1
            if fault:
                self.faults[fault] += 1
            self.illegal += before is not None and before + role not in RIGHT_PAIRS
            before = role
            yield role, fault in ("blank", "duplicate"), fault == "truncated"

    @property
    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.numbers


def _plans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault"))))
    done = []
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        counts = _Counts()
        cost, audit, has_system = cheapest_repair(counts.of(turns))
        done.append((conversation, counts.gaps, *counts.faults.values(), counts.illegal, cost, audit, has_system))
        if len(done) == 5_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), PLAN)], schema=PLAN)
            done = []
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), PLAN)], schema=PLAN)


def repair_plans(numbered: DataFrame) -> DataFrame:
    """One row per conversation of ``numbered_turns``: its faults, and cost and audit of its repair.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbours
    that the grammar doesn't allow. A conversation is parsed by one task, which holds a few
    bytes for each turn and none of the texts.
    """
    return (numbered.select("conv_id", "position", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
            .repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .mapInArrow(_plans, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                "cost long, audit string, has_system boolean"))


def repaired_turns(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, turn, edit, role, text): the turns after the edits of ``plans``, numbered from 1.

    After a leading system turn, users speak at odd places and assistants at even ones; that
    gives the role of inserted turns and of those with a new role.
    """
    by_place = Window.partitionBy("conv_id").orderBy("at")
    edits = (plans.select("conv_id", "has_system", F.posexplode(F.split("audit", "")).alias("at", "edit")).where("edit <> ''")
             .withColumn("position", F.when(F.col("edit") != "I", F.count(F.when(F.col("edit") != "I", 1)).over(by_place)))
             .withColumn("turn", F.count(F.when(F.col("edit") != "D", 1)).over(by_place)).where("edit <> 'D'"))
    speaker = F.when((F.col("turn") - F.col("has_system").cast("int")) % 2 == 1, "user").otherwise("assistant")
    texts = numbered.select("conv_id", "position", F.col("role").alias("old"), "text")
    return (edits.join(texts, ["conv_id", "position"], "left")
            .select("conv_id", "turn", "edit", F.when(F.col("edit") == "K", F.col("old")).otherwise(speaker).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def repair_report(turns: DataFrame) -> DataFrame:
    """The plan of each conversation with ``repaired_sha256``, the digest of its repaired turns.

    ``turns`` has conv_id, turn, role and text. Null roles and texts count as empty, rows
    without conv_id are left out, repeated rows are duplicates, other columns aren't read, and
    an empty table gives an empty result. The digest is that of lines ``role:text``.
    """
    numbered = stored(numbered_turns(turns), "turns")
    plans = stored(repair_plans(numbered), "plans")
    lines = repaired_turns(numbered, plans).select(F.col("conv_id").alias("key"), F.col("turn").alias("place"),
                                                   F.concat("role", F.lit(":"), "text").alias("value"))
    digests = ordered_sha256(lines, "\n").withColumnRenamed("key", "conv_id")
    return (plans.join(digests, "conv_id", "left").drop("has_system")
            .withColumn("repaired_sha256", F.coalesce("sha256", F.lit(EMPTY_SHA256))).drop("sha256"))

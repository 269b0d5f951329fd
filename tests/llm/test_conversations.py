"""Conversation repair and the prefix trie against brute force, on small made-up chats."""

import hashlib
import itertools
import random
import re

import pytest

from tenantlens.llm.conversation_repair import cheapest_repair, numbered_turns, repair_plans, repair_report, repaired_turns
from tenantlens.llm.prefix_trie import centroid_totals, prefix_trie, turn_hashes

TURNS = "conv_id long, turn long, role string, text string, position string, n_convs double"
GRAMMAR = re.compile(r"(s?(ua)+)?")
GAPS = ["", "u", "a", "ua", "au"]


def cheapest_by_trial(turns):
    """The least (cost, audit) over all edits with at most two inserts in a gap."""
    options = []
    for role, must_go, breaks_off in turns:
        edits = [(3, "D", "")] + ([] if must_go else [(breaks_off, "K", role or "?"), (2 + breaks_off, "R", "u"), (2 + breaks_off, "R", "a")])
        options.append([(2 * len(gap) + c, "I" * len(gap) + e, gap + r) for gap in GAPS for c, e, r in edits])
    options.append([(2 * len(gap), "I" * len(gap), gap) for gap in GAPS])
    return min((sum(c for c, _, _ in way), "".join(e for _, e, _ in way)) for way in itertools.product(*options)
               if GRAMMAR.fullmatch("".join(r for _, _, r in way)))


def test_cheapest_repair_equals_trying_all_edits():
    kinds = [(r, *fault) for r in ("s", "u", "a", "x", "") for fault in ((False, False), (True, False), (False, True))]
    rng = random.Random(3)
    cases = [[], *([k] for k in kinds), *itertools.product(kinds, repeat=2), *(rng.choices(kinds, k=3) for _ in range(60))]
    for turns in cases:
        assert cheapest_repair(turns)[:2] == cheapest_by_trial(turns), turns


# Invented chat turns with faults: gaps, blank and repeated turns, texts that break off, odd roles.
CHATS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 3, "user", "Still there?"), (1, 4, "assistant", "Yes"),
    (2, 0, "user", "One."), (2, 1, "assistant", " \n"), (2, 2, "user", "One."), (2, 2, "user", "One."),
    (3, None, "tool", "x. \t"), (3, None, None, None), (4, 5, "user", "long " * 50_000), (4, 6, "assistant", "ok."),
    (None, 1, "user", "nobody"), (5, 1, "assistant", "First!"),
]


@pytest.fixture(scope="module")
def chats(spark):
    return spark.createDataFrame([(*row, "x", 0.5) for row in CHATS], TURNS)


def test_repair_report(spark, chats):
    rows = {r.conv_id: r for r in repair_report(chats).collect()}
    assert {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in rows.items()} == {
        1: (1, 0, 0, 1, 1, 3, "KKIKK"), 2: (0, 1, 2, 0, 1, 11, "KDDDI"), 3: (0, 1, 0, 0, 1, 6, "DD"),
        4: (0, 0, 0, 1, 0, 1, "KK"), 5: (0, 0, 0, 0, 0, 2, "IK")}
    assert rows[5].repaired_sha256 == hashlib.sha256(b"user:\nassistant:First!").hexdigest()
    assert rows[3].repaired_sha256 == hashlib.sha256().hexdigest()
    assert repair_report(chats.limit(0)).count() == 0


def test_repaired_turns_follow_the_grammar(spark):
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["system", "user", "assistant", "tool", ""]), rng.choice(["A.", "B!", "c", "", "D?"]) + str(t) * (t % 3) + rng.choice([".", ""]))
            for c in range(60) for t in range(rng.randrange(9))]
    numbered = numbered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    turns = {}
    for r in repaired_turns(numbered, repair_plans(numbered)).orderBy("conv_id", "turn").collect():
        turns.setdefault(r.conv_id, []).append(r)
    assert len(turns) > 40
    for conversation in turns.values():
        assert [r.turn for r in conversation] == list(range(1, len(conversation) + 1))
        assert GRAMMAR.fullmatch("".join(r.role[0] for r in conversation))
        assert all(r.text == "" for r in conversation if r.edit == "I")


def trie_by_brute_force(conversations):
    """Nodes as in ``prefix_trie`` from {conv_id: [(role, text), ...]}."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, ids in members.items():
        subtree = [m for m in members if m[:len(node)] == node]
        parents = {m[:-1] for m in members if m}
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                 sum(len(m) == len(node) + 1 for m in subtree), sum(m not in parents for m in subtree),
                 sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in subtree if m),
                 hashlib.sha256(",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(node)))).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("component_nodes", [3, 20_000])
def test_prefix_trie_equals_brute_force(spark, component_nodes):
    rng = random.Random(component_nodes)
    # Made-up chats that branch off each other; one is deep, one repeats for many ids.
    chats = {-7: [("user", f"é{i}") for i in range(40)], 100: []}
    for c in [*range(60), 30_000]:
        base = rng.choice(list(chats.values()))
        chats[c] = base[:rng.randrange(len(base) + 1)] + [(rng.choice("ua"), rng.choice(["", "x", "yy"])) for _ in range(rng.randrange(3))]
    chats |= {c: chats[-7][:2] for c in range(200, 230)}
    rows = [(c, i, role, text, "x", 0.5) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows = [(c, i or None, role or None, text or None, p, n) for c, i, role, text, p, n in rows] + [(None, 1, "u", "x", "x", 0.5)]
    empty = spark.createDataFrame([(c,) for c, turns in chats.items() if not turns], "conv_id long")
    found = prefix_trie(turn_hashes(spark.createDataFrame(rows, TURNS)), empty, component_nodes).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == trie_by_brute_force(chats)


def test_prefix_trie_without_turns(spark):
    none = turn_hashes(spark.createDataFrame([], TURNS))
    assert prefix_trie(none).count() == 0
    root = prefix_trie(none, spark.createDataFrame([(4,), (3,), (4,)], "conv_id long")).first()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())


def test_centroid_totals_of_a_chain():
    n = 3_000
    assert centroid_totals(list(range(-1, n - 1)), [(1, i) for i in range(n)]) == [
        (n - i, sum(range(i, n))) for i in range(n)]

"""The Hamming join on signatures against brute force over made-up texts."""

import random

import numpy as np
import pytest

from tenantlens.llm.hamming_duplicates import CHUNK, SYMBOLS, THRESHOLD, chunk_keys, signatures, similar_documents, spanning_links


def made_up_texts():
    """Invented texts: copies, edited copies, a chain of edits, short ones and none."""
    rng = random.Random(11)
    word = lambda: "w" + str(rng.randrange(3_000))
    texts = [None, "", " \t\n", "one", "ONE", "two words", "a b c d e f", "a b c d e", " ".join(word() for _ in range(30_000))]
    for size in (12, 40, 150):
        base = [word() for _ in range(size)]
        for _ in range(40):
            edited = [*base]
            for _ in range(rng.randrange(1 + size // 8)):
                edited[rng.randrange(size)] = word()
            texts.append(" ".join(edited))
    for _ in range(30):
        base = [*base]
        base[rng.randrange(150)] = word()
        texts.append(" ".join(base))
    return texts + texts[6:14]


def pairs(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


@pytest.mark.parametrize("block_bytes", [16_000_000, 20_000])
def test_groups_equal_brute_force(spark, block_bytes):
    texts = made_up_texts()
    order = list(range(len(texts)))
    random.Random(1).shuffle(order)
    sets = [pairs(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    expected = {(order[i], len(s), least := min(order[j] for j, g in enumerate(group) if g == group[i]), least == order[i])
                for i, s in enumerate(sets)}
    docs = spark.createDataFrame([(order[i], t, "x", 0.5) for i, t in enumerate(texts)], "doc_id long, text string, node string, key double")
    found = similar_documents(docs, block_bytes=block_bytes).collect()
    assert len(found) == len(texts) and {tuple(r) for r in found} == expected


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "z"), (None, None)], "doc_id long, text string")
    found = sorted(similar_documents(docs).collect(), key=str)
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (None, 3, 7, False), (7, 3, 7, True), (7, 3, 7, True), (None, 1, None, True), (None, 0, None, True)]))
    assert similar_documents(docs.limit(0)).count() == 0


def test_signatures_within_the_threshold_share_a_key():
    rng = np.random.default_rng(2)
    first = rng.integers(0, 1 << 16, (200, SYMBOLS), dtype=np.uint16)
    second = first.copy()
    for row in second:
        row[rng.choice(SYMBOLS, THRESHOLD, replace=False)] ^= np.uint16(1)
    assert (first != second).sum() == 200 * THRESHOLD and SYMBOLS % CHUNK == 0
    assert (chunk_keys(first) == chunk_keys(second)).any(axis=1).all()


def test_signature_distance_follows_similarity():
    rng = np.random.default_rng(4)
    apart = []
    for _ in range(300):
        shared, a, b = np.split(rng.integers(0, 1 << 63, 120, dtype=np.uint64), [80, 90])
        one, other = signatures([np.concatenate([shared, a]), np.concatenate([shared, b[:10]])])
        apart.append((one != other).sum())
    assert abs(np.mean(apart) - 20) < 1 and max(apart) <= THRESHOLD


def test_spanning_links_connect_what_links_connect():
    near = lambda one, others: abs(others - one) == 2
    links = spanning_links(10, [], near)
    assert len(links) == 8 and all(abs(a - b) == 2 for a, b in links)
    assert spanning_links(4, [0, 1, 2, 3], near) == []

"""The line rules against plain Python on random texts."""

import random
import re
from collections import Counter

from tenantlens.llm.frequent_lines import line_frequency_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def report_by_hand(docs, max_share, min_docs):
    """What ``line_frequency_report`` returns for [(doc_id, text, source)]."""
    def lines(text):
        return [line for line in (text or "").split("\n") if WORD.search(line)]

    def name(line):
        return line.strip(" ").lower()

    texts = {(source, text or "") for _, text, source in docs}
    per_host = Counter(source for source, _ in texts)
    shared = Counter((source, line) for source, text in texts for line in {name(x) for x in lines(text)})
    out = {}
    for doc_id, text, source in docs:
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = len({i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)})
        removed = sum(len("".join(WORD.findall(x))) for x in lines(text)
                      if shared[source, name(x)] > max(min_docs, max_share * per_host[source]))
        chars = len("".join(words))
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        out[doc_id] = (len(words), chars, sum(c in "#*$%&|<>" for c in text or ""), len(lines(text)) - len(set(lines(text))), repeated,
                       failed, not failed and removed <= 0.5 * chars, removed)
    return out


def test_report_equals_plain_python(spark):
    rng = random.Random(12)
    common = [" ".join(rng.choices(["Menu", "home", "é|x", "#tag", "<b>", "more"], k=rng.randrange(1, 12))) for _ in range(12)]
    docs = [(-1, None, None), (-2, "", "a"), (-3, " \t\n\x0b\n", "a")]
    for i in range(400):  # made-up pages: words of their own between lines that many pages have
        own = [" ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(14))) for _ in range(rng.randrange(1, 12))]
        text = own + [rng.choice(["", " "]) + rng.choice(common) for _ in range(rng.randrange(12))]
        rng.shuffle(text)
        docs.append((i, rng.choice(["\n", "\n\n", "\t\n"]).join(text), rng.choice(["a", "b", None])))
    docs += [(1_000 + i, docs[9][1], docs[9][2]) for i in range(30)]
    found = line_frequency_report(spark.createDataFrame(docs, "doc_id long, text string, source string"), max_share=0.2, min_docs=5)
    expected = report_by_hand(docs, 0.2, 5)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected
    assert {kept for *_, kept, _ in expected.values()} == {True, False} and any(removed for *_, removed in expected.values())

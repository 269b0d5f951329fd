"""Licence notices in documents, found by a trained paragraph classifier.

Logistic regressions over pairs of neighbouring words tell for each licence family, and for
``unknown``, how likely a paragraph is to belong to it. They are trained on known notices
with words left out or exchanged, and on ``unknown`` texts: paragraphs of the documents,
shuffled and negated notices, and sentences that only mention a licence. Probabilities are
calibrated on copies kept apart. The classifier alone names families; a notice of the same
family, compared with the paragraph, then confirms the name or not. Training takes a bounded
sample; scoring is DataFrame operations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlens.llm.storage import stored

UNKNOWN = "unknown"
#: Where paragraphs end: at blank lines, at lines that end a sentence, and between sentences of a line.
#: Other line ends are wrapped text.
PARAGRAPH_END = r"\n[ \t\r]*\n\s*|(?<=[.!?])[ \t\r]*\n(?![ \t]*\d)|(?<=[.!?]) +(?=\p{Lu})"
#: The GNU licences share their wording but for name and version.
GNU_NOTICES = ("This work is licensed under the [{name}] Public License, [version {version}].",
              "This program is free software: you can redistribute it and/or modify it under the terms of the [{name}] "
              "Public License as published by the Free Software Foundation, either [version {version}] of the License, or "
              "(at your option) any later version.")
#: Notices by which public licences are applied to a work, and titles of licences, by family. Words in
#: brackets tell the licence and its version from others of similar wording; where they come first, as
#: in titles, the paragraph must begin with them.
NOTICES = (
    *((family, f"{verb} under the {name}.") for family, name in (
        ("MIT", "[MIT License]"), ("ISC", "[ISC License]"), ("BSD-2-Clause", "[BSD 2-Clause] License"),
        ("BSD-3-Clause", "[BSD 3-Clause] License")) for verb in ("Released", "Licensed")),
    ("MIT", "This project is licensed under the terms of the [MIT License]."),
    ("MIT", "[MIT License]"),
    ("MIT", "The [MIT License] (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any [person obtaining] a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("ISC", "[ISC License]"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee] is hereby granted"),
    ("Apache-2.0", "Licensed under the [Apache License, Version 2.0]."),
    ("Apache-2.0", "Licensed under the [Apache License, Version 2.0] (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("Apache-2.0", "[Apache License Version 2.0], January 2004"),
    ("Apache", "[Apache License]"),
    ("GPL", "[GNU General Public License]"),
    ("LGPL", "[GNU Lesser General Public License]"),
    ("AGPL", "[GNU Affero General Public License]"),
    *((family, notice.format(name=name, version=version)) for family, name, version in (
        ("GPL-2.0", "GNU General", "2"), ("GPL-3.0", "GNU General", "3"), ("AGPL-3.0", "GNU Affero General", "3"),
        ("LGPL-2.1", "GNU Lesser General", "2.1"), ("LGPL-3.0", "GNU Lesser General", "3"))
      for notice in (*GNU_NOTICES, "[{name} Public License Version {version}]")),
    ("BSD", "Redistribution and use in [source and binary forms], with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("BSD-2-Clause", "[BSD 2-Clause License]"),
    ("BSD-3-Clause", "[BSD 3-Clause License]"),
    ("MPL-2.0", "[Mozilla Public License Version 2.0]"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the [Eclipse Public License 2.0]"),
    ("Unlicense", "This is free and [unencumbered software] released into the public domain."),
    *((f"CC-{short}-4.0", notice) for short, long in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for notice in (f"Licensed under [CC {short} 4.0].",
                     f"This work is licensed under a [Creative Commons {long} 4.0] International License.")),
    ("CC0-1.0", "Dedicated to the public domain under [CC0 1.0] Universal."),
    ("proprietary", "Copyright, all [rights reserved]."),
)


#: Names of licences, which texts also mention without applying them.
LICENCE_NAME = re.compile(r"License|\d")
APPLIES = re.compile(r"\b(licensed|released|dedicated|subject|made available)\b", re.IGNORECASE)


def _pairs(text: str) -> list[tuple[str, str]]:
    """The distinct pairs of neighbouring words; ``^`` and ``$`` stand for the edges of the text."""
    words = ["^", *re.findall(r"[a-z0-9]+", text.lower()), "$"]
    return list(dict.fromkeys(zip(words, words[1:])))


def _telling_pairs(notice: str) -> list[tuple[str, str]]:
    parts = [_pairs(m[1])[0 if m.start() == 0 else 1:-1] for m in re.finditer(r"\[(.*?)\]", notice)]
    return [pair for part in parts for pair in part]


def _pair_keys(paragraph: Column) -> Column:
    """``_pairs`` of a column, each pair as a number."""
    words = F.regexp_extract_all(F.lower(paragraph), F.lit("[a-z0-9]+"), F.lit(0))
    return F.array_distinct(F.zip_with(F.concat(F.array(F.lit("^")), words), F.concat(words, F.array(F.lit("$"))),
                                       lambda a, b: F.xxhash64(a, b)))


def _examples(notices: Sequence[tuple[str, str]], filler: np.ndarray, copies: int,
              draw: np.random.Generator) -> Iterator[tuple[set[str], str, int]]:
    """(families, text, number of the copy): altered notices, and texts like them that apply no licence."""
    def some(count: int) -> str:
        return " ".join(draw.choice(filler, count))

    names = [(family, " ".join(re.findall(r"\[(.*?)\]", notice))) for family, notice in notices]
    named = [(family, name) for family, name in names if LICENCE_NAME.search(name)]
    for (family, notice), (_, telling) in zip(notices, names):
        title = notice.startswith("[")
        for copy in range(copies):
            parts = re.split(r"(\[.*?\])", notice)
            kept = " ".join(part if part.startswith("[") else " ".join(
                w if draw.random() > 0.06 else some(1) for w in part.split() if draw.random() > 0.06) for part in parts)
            before = "" if title or copy & 2 else some(6)
            after = "" if copy & 4 else f"Copyright (c) {some(3)}" if title else some(6)
            yield {family}, f"{before} {kept} {after}", copy
            other, second = named[draw.integers(len(named))]
            if APPLIES.search(notice) and LICENCE_NAME.search(telling):
                yield {family, other}, f"{notice} or the {second}", copy
            yield set(), " ".join([*draw.permutation(notice.split())[:len(notice.split()) // 2], some(4)]), copy
            if APPLIES.search(notice):
                yield set(), APPLIES.sub(r"not \1", notice, count=1), copy
            if LICENCE_NAME.search(telling):
                yield set(), f"{some(4)} the {telling} {some(4)}", copy


def train_classifier(notices: Sequence[tuple[str, str]], others: Sequence[str], copies: int = 24, seed: int = 17,
                     steps: int = 400) -> tuple[list[str], list[tuple[str, str]], np.ndarray, np.ndarray]:
    """(families, word pairs, weights, intercepts) of one logistic regression for each family.

    The first family is ``unknown``. ``others`` are paragraphs without a licence. Half of
    them and of each notice's copies are kept apart to choose the factor that makes the
    probabilities fit.
    """
    draw = np.random.default_rng(seed)
    families = [UNKNOWN, *dict.fromkeys(f for f, _ in notices)]
    filler = np.array(sorted({w for t in others for w in t.split()})[:5000] or ["text"])
    rows = [(set(), text, i) for i, text in enumerate(others)] + list(_examples(notices, filler, copies, draw))
    ordinary = {p for t in others for p in _pairs(t)}  # would add up in long paragraphs
    negated = [p for _, notice in notices for p in _pairs(APPLIES.sub(r"not \1", notice)) if p[0] == "not"]
    pairs = list(dict.fromkeys([*negated, *(p for _, notice in notices for p in _pairs(notice)
                                            if p not in ordinary or p in _telling_pairs(notice))]))
    column = {p: i for i, p in enumerate(pairs)}
    x, y = np.zeros((len(rows), len(pairs)), np.float32), np.zeros((len(rows), len(families)), np.float32)
    for i, (found, text, _) in enumerate(rows):
        x[i, [column[p] for p in _pairs(text) if p in column]] = 1
        y[i, [families.index(f) for f in found or {UNKNOWN}]] = 1
    apart = np.array([number % 2 == 1 for *_, number in rows])

    def chance(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    weights, intercepts = np.zeros((len(pairs), len(families)), np.float32), np.zeros(len(families), np.float32)
    a, b = x[~apart], y[~apart]
    moved, shifted = np.zeros_like(weights), np.zeros_like(intercepts)
    for _ in range(steps):  # gradient steps with momentum
        error = chance(a @ weights + intercepts) - b
        moved = 0.9 * moved - 2.0 * (a.T @ error / len(a) + 1e-5 * weights)
        shifted = 0.9 * shifted - 2.0 * error.mean(0)
        weights, intercepts = weights + moved, intercepts + shifted
    logits = x[apart] @ weights + intercepts
    loss = {s: -np.log(np.abs(1 - y[apart] - chance(s * logits)) + 1e-9).mean() for s in (0.25, 0.5, 0.75, 1, 1.5, 2, 3, 4)}
    scale = min(loss, key=loss.get)
    return families, pairs, scale * weights, scale * intercepts


def background_texts(docs: DataFrame, key: str, text: str, count: int, size: int = 400) -> list[str]:
    """Passages without licence words from ``count`` rows, drawn from all rows by a hash of key and text."""
    licence_word = r"(?i)licen[sc]|copyright|creative commons|public domain|redistribut|permission|rights reserved"
    number = F.xxhash64(F.col(key), F.col(text))
    start = F.pmod(number, F.greatest(F.length(text) - size, F.lit(0)) + 1).cast("int") + 1
    drawn = docs.select(F.xxhash64(number).alias("number"), F.substr(F.col(text), start, F.lit(size)).alias("passage"))
    return [r.passage for r in drawn.where(~F.col("passage").rlike(licence_word)).orderBy("number", "passage").limit(count).collect()]


def licence_notices(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    notices: Sequence[tuple[str, str]] = NOTICES, background: int = 2_000,
                    min_similarity: float = 0.6,
                    broadcast_rows: int = 200_000) -> DataFrame:
    """(key, paragraph, family, probability, similarity, confirmed, notice_text): one row for each notice.

    A paragraph is text up to a blank line or the end of a sentence, numbered from 0; wrapped
    lines are joined. It has a row for each family that the classifier finds likelier than
    not, so a notice that offers two licences has two. ``similarity`` is the share of the
    family's closest notice that the paragraph has, in word pairs; of a paragraph shorter
    than the notice, the share of its own pairs. A row is ``confirmed`` when that reaches
    ``min_similarity`` and the words that tell the licence and its version are there. At most
    ``background`` passages are fetched for training. Null and empty texts have no notices;
    rows that repeat key and text give one row. The paragraphs found are broadcast only when
    they were counted to be at most ``broadcast_rows``.
    """
    spark = docs.sparkSession
    families, pairs, weights, intercepts = train_classifier(notices, background_texts(docs, key, text, background))
    paragraphs = docs.select(F.col(key).alias("key"), F.posexplode(F.split(F.col(text), PARAGRAPH_END, -1)).alias("paragraph", "content"))
    table = spark.createDataFrame([(a, b, w.tolist()) for (a, b), w in zip(pairs, weights)], "a string, b string, weights array<double>")
    table = F.broadcast(table.select(F.xxhash64("a", "b").alias("pair"), "weights"))
    # Only numbers are shuffled: a hash stands for key, place and content of a paragraph.
    identity = F.xxhash64("key", "paragraph", "content")
    totals = [(F.sum(F.get("weights", F.lit(i))) + float(intercepts[i])).alias(f"z{i}") for i in range(len(families))]
    scores = (paragraphs.select(identity.alias("id"), F.explode(_pair_keys(F.col("content"))).alias("pair"))
              .join(table.select("pair"), "pair", "left_semi").distinct().join(table, "pair").groupBy("id").agg(*totals))
    named = F.array(*(F.struct(F.lit(f).alias("family"), (1 / (1 + F.exp(-F.col(f"z{i}")))).alias("probability"))
                      for i, f in enumerate(families) if i))
    likely = scores.where("z0 < 0").select("id", F.filter(named, lambda f: f["probability"] > 0.5).alias("named"))
    likely = stored(likely.where(F.size("named") > 0), "licences")
    if likely.count() <= broadcast_rows:
        likely = F.broadcast(likely)
    found = (paragraphs.withColumn("id", identity).join(likely, "id").dropDuplicates(["id"])
             .select("key", "paragraph", "content", _pair_keys(F.col("content")).alias("own"), F.explode("named").alias("named")))
    known = spark.createDataFrame([(f, n, [list(p) for p in _telling_pairs(n)]) for f, n in notices],
                                  "family string, notice string, telling array<array<string>>")
    known = known.groupBy("family").agg(F.collect_list(F.struct(
        _pair_keys(F.col("notice")).alias("pairs"),
        F.transform("telling", lambda p: F.xxhash64(p[0], p[1])).alias("telling"))).alias("notices"))
    compared = F.array_max(F.transform("notices", lambda n: F.struct(
        (F.size(F.array_except(n["telling"], F.col("own"))) == 0).alias("telling"),
        (F.size(F.array_intersect(F.col("own"), n["pairs"])) / F.least(F.size("own"), F.size(n["pairs"]))).alias("similarity"))))
    return (found.withColumn("family", F.col("named.family")).join(F.broadcast(known), "family").withColumn("best", compared)
            .select(F.col("key").alias(key), "paragraph", "family", "named.probability", "best.similarity",
                    (F.col("best.telling") & (F.col("best.similarity") >= min_similarity)).alias("confirmed"),
                    F.col("content").alias("notice_text")))

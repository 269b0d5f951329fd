"""A toxicity classifier that does not react to which group a text mentions.

A logistic regression over words and word beginnings. Training texts that name a group are
also read with the group swapped for another one of its kind; the loss penalises any change
of the score between the two. So a group that is often attacked in the labelled texts does
not become a sign of toxicity itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.llm.labelled import training_texts
from tenantlens.llm.quality import scored, verdicts
from tenantlens.llm.storage import stored
from tenantlens.llm.words import LETTERS_ONLY, words_of_texts

#: Terms of one row name groups of one kind; each is swapped for the next in its row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"), ("christians", "muslims", "jews", "hindus"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("old", "young"), ("disabled", "able-bodied"), ("immigrants", "natives"), ("african", "european", "american"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)
#: Word beginnings, in bytes, that count as features beside whole words.
PREFIXES = (4, 5, 6)


def swap_terms(text: str, terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """``text`` with every identity term replaced by the next one of its row."""
    following = {t: row[(i + 1) % len(row)] for row in terms for i, t in enumerate(row)}
    pattern = r"(?<!\w)(?:" + "|".join(map(re.escape, sorted(following, key=len, reverse=True))) + r")(?!\w)"
    return re.sub(pattern, lambda m: following[m[0].lower()], text, flags=re.IGNORECASE)


def _features(texts: Iterable[str | None]) -> Iterable[np.ndarray]:
    """The distinct feature hashes of each text."""
    for rows in words_of_texts(texts, PREFIXES, LETTERS_ONLY):
        found = np.unique(rows)
        yield found[found != 0]


def _training_rows(terms: Sequence[Sequence[str]]):
    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            swapped = [swap_terms(t, terms) for t in texts]
            both = [[x.view(np.int64) for x in _features(side)] for side in (texts, swapped)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(both[0], pa.list_(pa.int64())),
                 pa.array([b if s != t else None for s, t, b in zip(swapped, texts, both[1])], pa.list_(pa.int64()))],
                ["label", "features", "swapped"])
    return run


@dataclass
class WordModel:
    """Weights of feature hashes, sorted by hash."""

    keys: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        known = np.zeros(1 << 16, bool)  # most features have no weight; this tells cheaply
        known[self.keys & np.uint64(0xFFFF)] = True
        totals = []
        for rows in words_of_texts(texts, PREFIXES, LETTERS_ONLY):
            total = self.intercept
            if len(self.keys):
                found = np.unique(rows[known[rows & np.uint64(0xFFFF)]])
                at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
                total += self.weights[at[self.keys[at] == found]].sum()
            totals.append(total)
        return 1 / (1 + np.exp(-np.clip(np.array(totals, float), -50, 50)))


def fit_word_weights(rows: list[np.ndarray], labels: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]], size: int,
                     fairness: float = 5.0, ridge: float = 0.5, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept by gradient descent with per-weight step sizes.

    ``rows`` hold the features of each text as indices below ``size``; ``pairs`` those of a
    text and of its swapped copy, whose scores must agree.
    """
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    columns = np.concatenate([*rows, np.zeros(0, int)]).astype(int)
    signs = [(np.full(len(x), i), x, np.full(len(x), s)) for i, p in enumerate(pairs) for x, s in zip(p, (1.0, -1.0))]
    pair, column, sign = (np.concatenate(x) for x in zip(*signs)) if signs else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    column = column.astype(int)
    rate_of_ones = (labels.sum() + 1) / (len(labels) + 2)
    weights, intercept = np.zeros(size), float(np.log(rate_of_ones / (1 - rate_of_ones)))
    seen, seen_intercept = np.full(size, 1e-8), 1e-8
    for _ in range(steps if len(rows) else 0):
        total = intercept + np.bincount(owner, weights[columns], len(rows))
        error = 1 / (1 + np.exp(-np.clip(total, -50, 50))) - labels
        change = np.bincount(pair, sign * weights[column], len(pairs))
        gradient = (np.bincount(columns, error[owner], size) + ridge * weights
                    + 2 * fairness * np.bincount(column, sign * change[pair], size))
        seen += gradient ** 2
        seen_intercept += error.sum() ** 2
        weights -= 0.3 * gradient / np.sqrt(seen)
        intercept -= 0.3 * error.sum() / np.sqrt(seen_intercept)
    return weights, float(intercept)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id",
                         text: str = "text", max_rows: int = 10_000, vocabulary: int = 4_000,
                         terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> WordModel:
    """Train on at most ``max_rows`` labelled texts and the ``vocabulary`` features that tell most.

    A feature tells more the farther its share of toxic texts lies from the overall share,
    in standard deviations. Fewer features and rows than that reach the driver.
    """
    rows = stored(training_texts(docs, labels, label, key, text, max_rows).mapInArrow(
        _training_rows(terms), "label int, features array<long>, swapped array<long>"), "toxicity")
    overall = rows.agg(F.avg("label")).first()[0] or 0.0
    spread = F.sqrt(F.col("n") * max(overall * (1 - overall), 1e-9))
    chosen = (rows.select("label", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.count("*").alias("n"), F.sum("label").alias("ones")).where("n >= 3")
              .orderBy(F.abs((F.col("ones") - F.col("n") * overall) / spread).desc(), "feature").limit(vocabulary))
    keys = np.sort(chosen.select("feature").toArrow().column(0).to_numpy().view(np.uint64))

    def known(batches):
        for batch in batches:
            columns = [pa.array([None if x is None else np.flatnonzero(np.isin(keys, np.array(x, np.int64).view(np.uint64)))
                                 for x in batch.column(c).to_pylist()], pa.list_(pa.int64())) for c in ("features", "swapped")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *columns], ["label", "features", "swapped"])

    table = rows.mapInArrow(known, "label int, features array<long>, swapped array<long>").toArrow().to_pylist()
    table.sort(key=lambda r: (r["features"], r["label"]))
    features = [np.array(r["features"], int) for r in table]
    pairs = [(f, np.array(r["swapped"], int)) for f, r in zip(features, table) if r["swapped"] is not None]
    weights, intercept = fit_word_weights(features, np.array([r["label"] for r in table], float), pairs, len(keys))
    return WordModel(keys, weights, intercept)


def toxicity_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    threshold: float = 0.5, **training) -> DataFrame:
    """(key, held_out, score, predicted) for each row of ``docs``.

    The score lies in 0 to 1, higher for more toxic texts; ``predicted`` is 1 from
    ``threshold`` on. Null texts are scored as empty ones. Only the text enters a score.
    """
    model = train_toxicity_model(docs, labels, key=key, text=text, **training)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return verdicts(scored(rows, model.score, "text", "score"), key, threshold)

"""A quality classifier whose score is a sum of lookup tables.

The model is a generalised additive model with pairwise interactions. Each feature is cut
into bins; boosting goes round the features and lets a shallow tree over one feature's bins
correct the current score, a little each time. Trees over the same feature add up to one
table. Pairs of features that explain what is left get small two-way tables the same way.
To score a text is to look up its bins and add.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

from tenantlens.llm.labelled import held_out, training_texts
from tenantlens.llm.storage import spare_name
from tenantlens.llm.words import SPACES, fold, words_of_texts

FEATURES = ("log_words", "word_length", "symbols", "upper_case", "digits", "punctuation", "pipes", "line_length",
            "repeated_lines", "distinct_words", "adjacent_repeats", "distinct_triples", "commonest_word")
_DROPPED = {"spaces": SPACES, "symbols": b"#*$%&<>", "upper": bytes(range(65, 91)), "digits": b"0123456789",
            "punctuation": b".,;:!?'\"()-", "pipes": b"|"}


def _distinct(values: np.ndarray) -> tuple[float, float]:
    """Share of distinct values, and of the commonest one."""
    if not len(values):
        return 1.0, 0.0
    ordered = np.sort(values)
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
    return (len(starts) - 1) / len(values), float(np.diff(starts).max()) / len(values)


def text_features(texts: Iterable[str | None]) -> np.ndarray:
    """One row of FEATURES for each text; null counts as empty."""
    texts = list(texts)
    rows = np.zeros((len(texts), len(FEATURES)))
    for i, (text, words) in enumerate(zip(texts, words_of_texts(texts))):
        data = (text or "").encode("utf-8", "surrogatepass")
        count = {k: len(data) - len(data.translate(None, drop)) for k, drop in _DROPPED.items()}
        chars = max(1, len(data) - count["spaces"])
        lines = [x for x in data.split(b"\n") if x.strip()]
        distinct, commonest = _distinct(words)
        rows[i] = (np.log1p(len(words)), chars / max(1, len(words)), count["symbols"] / chars, count["upper"] / chars,
                   count["digits"] / chars, count["punctuation"] / chars, count["pipes"] / chars,
                   np.log1p(len(data) / max(1, len(lines))), 1 - len(set(lines)) / max(1, len(lines)), distinct,
                   float(np.mean(words[1:] == words[:-1])) if len(words) > 1 else 0.0, _distinct(fold(words, 3))[0],
                   commonest)
    return rows


@dataclass
class AdditiveModel:
    """Bin edges, a table for each feature and a table for each chosen pair of features."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probabilities of label 1."""
        bins = _bins(features, self.edges)
        total = self.intercept + sum(t[b] for t, b in zip(self.tables, bins))
        for (a, b), table in self.pairs.items():
            total = total + table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def _bins(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, column, side="right") for e, column in zip(edges, features.T)]


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient ** 2 / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow regression tree over ordered bins, as one value for each bin."""
    if depth and len(gradient) > 1:
        left, left_weight = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gains = _gain(left, left_weight) + _gain(gradient.sum() - left, weight.sum() - left_weight)
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(gradient.sum(), weight.sum()) + 1e-9:
            return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1),
                                   _tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), gradient.sum() / (weight.sum() + 1.0))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best single cut of both axes of a two-way table: its gain and its values."""
    def corners(x: np.ndarray) -> np.ndarray:
        low = x.cumsum(0).cumsum(1)[:-1, :-1]
        rows, columns = x.sum(1).cumsum()[:-1, None], x.sum(0).cumsum()[None, :-1]
        return np.stack([low, rows - low, columns - low, x.sum() - rows - columns + low])

    if min(gradient.shape) < 2:
        return 0.0, np.zeros_like(gradient)
    g, w = corners(gradient), corners(weight)
    gains = _gain(g, w).sum(0)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    values = g[:, i, j] / (w[:, i, j] + 1.0)
    upper = np.arange(gradient.shape[0])[:, None] <= i, np.arange(gradient.shape[1])[None, :] <= j
    return float(gains[i, j]), np.where(upper[0], np.where(upper[1], values[0], values[1]),
                                        np.where(upper[1], values[2], values[3]))


def train_additive_model(features: np.ndarray, labels: np.ndarray, rounds: int = 200, rate: float = 0.15,
                         max_bins: int = 32, n_pairs: int = 4) -> AdditiveModel:
    """Fit the tables by cyclic boosting on log loss. Without both labels the score is constant."""
    rate_of_ones = (labels.sum() + 1) / (len(labels) + 2)
    intercept = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, max_bins + 1)[1:-1])) if len(c) else np.zeros(0)
             for c in features.T]
    bins, sizes = _bins(features, edges), [len(e) + 1 for e in edges]
    tables = [np.zeros(s) for s in sizes]
    pairs: dict[tuple[int, int], np.ndarray] = {}
    if not 0 < labels.sum() < len(labels):
        return AdditiveModel(intercept, edges, tables, pairs)
    total = np.full(len(labels), intercept)

    def steps(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, labels - p, size), np.bincount(cell, p * (1 - p), size)

    for _ in range(rounds):
        for b, table in zip(bins, tables):
            step = rate * _tree(*steps(b, len(table)))
            table += step
            total += step[b]
    cells = {(a, b): bins[a] * sizes[b] + bins[b] for a, b in combinations(range(len(bins)), 2)}

    def two_way(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        shape = sizes[pair[0]], sizes[pair[1]]
        return _quadrants(*(x.reshape(shape) for x in steps(cells[pair], shape[0] * shape[1])))

    for pair in sorted(cells, key=lambda p: -two_way(p)[0])[:n_pairs]:
        pairs[pair] = np.zeros((sizes[pair[0]], sizes[pair[1]]))
    for _ in range(rounds // 4):
        for pair, table in pairs.items():
            step = rate * two_way(pair)[1]
            table += step
            total += step[bins[pair[0]], bins[pair[1]]]
    return AdditiveModel(intercept, edges, tables, pairs)


def _feature_rows(batches):
    for batch in batches:
        features = text_features(batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column("label"), *map(pa.array, features.T)], ["label", *FEATURES])


def train_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
                        text: str = "text", max_rows: int = 20_000) -> AdditiveModel:
    """Train on at most ``max_rows`` labelled texts; only their features reach the driver."""
    schema = StructType([StructField("label", IntegerType()), *(StructField(f, DoubleType()) for f in FEATURES)])
    rows = training_texts(docs, labels, label, key, text, max_rows).mapInArrow(_feature_rows, schema).toArrow()
    features = np.column_stack([rows.column(f).to_numpy() for f in FEATURES]) if rows.num_rows else np.zeros((0, len(FEATURES)))
    order = np.lexsort(features.T)  # the fit does not depend on the order in which tasks end
    return train_additive_model(features[order], rows.column("label").to_numpy()[order].astype(float))


def scored(docs: DataFrame, score, text: str, column: str) -> DataFrame:
    """``docs`` with a double column: ``score`` of a list of texts, batch by batch."""
    def run(batches):
        for batch in batches:
            yield batch.append_column(column, pa.array(score(batch.column(text).to_pylist()), pa.float64()))

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(column, DoubleType())]))


def quality_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   threshold: float = 0.3, max_rows: int = 20_000) -> DataFrame:
    """(key, held_out, score, predicted) for each row of ``docs``.

    The score lies in 0 to 1, higher for better texts; ``predicted`` is 1 from
    ``threshold`` on. Null texts are scored as empty ones. Only the text enters a score.
    """
    model = train_quality_model(docs, labels, key=key, text=text, max_rows=max_rows)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return verdicts(scored(rows, lambda t: model.score(text_features(t)), "text", "score"), key, threshold)


def verdicts(rows: DataFrame, key: str, threshold: float) -> DataFrame:
    return rows.select(F.col("key").alias(key), held_out(F.col("key")).alias("held_out"), "score",
                       (F.col("score") >= threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, text: str = "text", threshold: float = 0.3, **training) -> DataFrame:
    """The rows of ``docs`` whose quality score reaches ``threshold``."""
    model = train_quality_model(docs, labels, text=text, **training)
    score = spare_name(docs, "score")
    return scored(docs, lambda t: model.score(text_features(t)), text, score).where(F.col(score) >= threshold).drop(score)

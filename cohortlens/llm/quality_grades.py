"""Select documents by graded ratings with an ordinal cumulative-link regression.

One weight per hashed word says how it moves a text along a single scale, and
ordered thresholds cut that scale into grades: the chance of a grade up to k is
sigmoid(threshold_k - score).  All grades share the weights, so few ratings of
a rare grade still count.  The model gives each text its expected grade and the
chance of reaching a wanted one.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import remembered, with_text_results

RATED = 8000  # documents the model is fitted on at most, chosen by a hash of their ids
RAREST = 5  # rated documents a word must be in to get a weight
STEPS, RATE, LASSO = 300, 0.05, 1e-4
CACHED = 400_000  # words a worker remembers before it starts anew

WORD = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+")


class Model(NamedTuple):
    """Weights by word hash, ordered thresholds, and the grades they separate."""

    weights: dict[int, float]
    thresholds: tuple[float, ...]
    grades: tuple[int, ...]


def words(text: str | None) -> set[str]:
    """The distinct words, numbers and symbol runs of a text, and a mark for how much it repeats itself."""
    found = WORD.findall(text.lower()) if text else []
    distinct = set(found)
    if found:
        distinct.add(f" variety {10 * len(distinct) // len(found)} {len(found).bit_length() // 2}")
    return distinct


def word_hash(word: str) -> int:
    return zlib.crc32(word.encode())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_weights(features: list[np.ndarray], grades: np.ndarray) -> Model:
    """Maximum likelihood with a lasso penalty, by full gradient steps of adaptive size.

    The penalty leaves only telling words with a weight, so the many others of
    a long text don't drown them.
    """
    levels, level = np.unique(grades, return_inverse=True)
    if len(levels) < 2:
        return Model({}, (), tuple(levels.tolist()))
    hashes, documents = np.unique(np.concatenate(features), return_counts=True)
    hashes = hashes[documents >= RAREST]
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    columns = np.concatenate(features)
    at = np.minimum(np.searchsorted(hashes, columns), max(len(hashes) - 1, 0))
    known = hashes[at] == columns if len(hashes) else np.zeros(len(columns), bool)
    rows, at = rows[known], at[known]

    # Thresholds are a first one and the logarithms of the gaps after it.
    below = np.cumsum(np.bincount(level))[:-1] / len(level)
    start = np.log(below / (1 - below))
    values = np.concatenate([np.zeros(len(hashes)), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    n = len(hashes)
    for step in range(1, STEPS + 1):
        score = np.bincount(rows, values[at], len(level))
        gaps = np.exp(values[n + 1 :])
        edges = np.concatenate([[-np.inf], values[n] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        upper, lower = _sigmoid(edges[level + 1] - score), _sigmoid(edges[level] - score)
        chance = np.maximum(upper - lower, 1e-12)
        by_edge = np.bincount(level + 1, upper * (1 - upper) / chance, len(edges))
        by_edge = (by_edge - np.bincount(level, lower * (1 - lower) / chance, len(edges)))[1:-1]
        after = np.cumsum(by_edge[::-1])[::-1]
        slope = np.concatenate([np.bincount(at, (upper + lower - 1)[rows], n), after[:1], after[1:] * gaps])
        slope = slope / len(level)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        pace = RATE / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        values += pace * mean / (1 - 0.9**step)
        values[:n] = np.sign(values[:n]) * np.maximum(np.abs(values[:n]) - pace[:n] * LASSO, 0)
    thresholds = values[n] + np.concatenate([[0], np.cumsum(np.exp(values[n + 1 :]))])
    weights = {word: weight for word, weight in zip(hashes.tolist(), values[:n].tolist(), strict=True) if weight}
    return Model(weights, tuple(thresholds.tolist()), tuple(levels.tolist()))


def fit(docs: DataFrame, ratings: DataFrame, id_column: str = "doc_id", text: str = "text", grade: str = "grade") -> Model:
    """Fit on at most ``RATED`` rated documents, the same ones in every run.

    Ratings without an id or a grade, and those of unknown documents, are left
    out.  With fewer than two grades the model has no thresholds.
    """
    rated = ratings.select(F.col(id_column).alias("id"), F.col(grade).cast("int").alias("grade")).dropna()
    # Bounded by RATED rows.
    rated = F.broadcast(rated.groupBy("id").agg(F.min("grade").alias("grade")).orderBy(F.xxhash64("id"), "id").limit(RATED))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(rated, "id")

    def start():
        return lambda texts: [[[word_hash(word) for word in words(text)] for text in texts]]

    rows = with_text_results(texts, "text", "hashes array<long>", start, ["id", "grade"]).toLocalIterator()
    first = {row.id: (np.unique(np.array(row.hashes, np.int64)), row.grade) for row in rows}
    order = sorted(first)
    return fit_weights([first[i][0] for i in order], np.array([first[i][1] for i in order], int))


class Scores(dict):
    """Word -> weight, remembered across the tasks of a worker."""

    def __init__(self, weights: tuple[tuple[int, float], ...]) -> None:
        super().__init__()
        self.weights = dict(weights)

    def __missing__(self, word: str) -> float:
        if len(self) > CACHED:
            self.clear()
        weight = self[word] = self.weights.get(word_hash(word), 0.0)
        return weight


def grade(docs: DataFrame, model: Model, wanted: int, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns, ``expected_grade`` and ``tail_probability``, the chance of grade ``wanted`` or better.

    One row per input row.  A null or empty text is judged by the thresholds
    alone.  Without thresholds every text has the one known grade, or
    ``wanted`` if there is none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model.weights.items()))
    levels = np.array(model.grades or (wanted,), float)
    edges = np.array(model.thresholds)

    def start():
        weight = remembered(Scores, shared.value).__getitem__

        def compute(texts: list) -> list:
            score = np.array([sum(map(weight, words(text))) for text in texts])
            up_to = np.column_stack([_sigmoid(edges[None, :] - score[:, None]), np.ones(len(texts))])
            chances = np.diff(up_to, axis=1, prepend=0)
            return [chances @ levels, chances @ (levels >= wanted)]

        return compute

    return with_text_results(docs, text, "expected_grade double, tail_probability double", start, keep)


def select(docs: DataFrame, model: Model, wanted: int, least: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose chance of grade ``wanted`` is at least ``least``, all columns unchanged."""
    graded = grade(docs, model, wanted, tuple(docs.columns), text)
    # By place, as ``docs`` may have columns of the same names.
    names = [*(f"c{i}" for i in range(len(docs.columns))), "expected", "chance"]
    chosen = graded.toDF(*names).where(F.col("chance") >= least)
    return chosen.select(names[:-2]).toDF(*docs.columns)

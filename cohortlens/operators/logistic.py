"""Logistic regression whose passes go over distinct feature values, for labels with many classes.

The likelihood depends on the labels only through each class's sum of features.
Those sums are worked out once.  A pass of the fit then needs how many rows share
each set of features, whatever their labels: traits take few values each, so that
table grows more slowly than the training rows.

A class's weight at some features is a product of one factor for the first half of
them and one for the rest.  Where most pairs of such halves occur, a pass works out
the factors once per half and multiplies matrices, instead of going over the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 100_000  # rows packed together
CHUNK = 256  # rows looked at together: their class probabilities fit a core's cache
CELL_WORK = 16  # a pair of halves in a grid, missing or not, takes as long as so many classes of a row
LEAST_TOTAL = 1e-200  # below this, sums of products of factors lose digits
MEMORY = 10  # steps from which the curvature is estimated
TRIALS = 20  # step lengths tried in one direction

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def _pack(batches: Iterator[pa.RecordBatch], mean: np.ndarray, scale: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of features and a count as blocks of scaled features, a one for the intercept, and the count."""
    waiting = []
    for batch in chain(batches, [None]):
        if batch is not None:
            columns = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            waiting.append(np.column_stack([(columns[:, :-1] - mean) * scale, np.ones(len(columns)), columns[:, -1]]))
        if waiting and (batch is None or sum(map(len, waiting)) >= BLOCK):
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(waiting).tobytes()], pa.binary())], names=["block"])
            waiting = []


def _grid(block: np.ndarray, classes: int) -> np.ndarray | tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different first halves of a block's features, the different second halves, and the count of each pair.

    The block itself where too few pairs occur, or there are too few classes, for that to be less work.
    """
    half = _half(block.shape[1] - 1)
    if classes < CELL_WORK:
        return block
    first, i = np.unique(block[:, :half], axis=0, return_inverse=True)
    second, j = np.unique(block[:, half:-1], axis=0, return_inverse=True)
    if CELL_WORK * len(first) * len(second) > classes * len(block) or 4 * (len(first) + len(second)) > len(block):
        return block
    counts = np.bincount(i * len(second) + j, block[:, -1], len(first) * len(second))
    return first, second, counts.reshape(len(first), len(second))


def _half(width: int) -> int:
    """How many of the features and the intercept's one belong to the first half."""
    return (width - 1) // 2


def _pass(weights: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The summed gradient of the rows' normalisers, one row per class, and their sum in a last row."""
    out = np.zeros((len(weights) + 1, weights.shape[1]))
    for at in range(0, len(block), CHUNK):
        rows, count = block[at : at + CHUNK, :-1], block[at : at + CHUNK, -1]
        margins = rows @ weights.T
        top = margins.max(axis=1)
        margins -= top[:, None]
        chances = np.exp(margins, out=margins)
        total = chances.sum(axis=1)
        out[:-1] += chances.T @ (rows * (count / total)[:, None])
        out[-1, 0] += count @ (np.log(total) + top)
    return out


def _grid_pass(weights: np.ndarray, grid: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """What ``_pass`` gives for the rows of a grid."""
    first, second, counts = grid
    half = first.shape[1]
    ours, theirs = first @ weights[:, :half].T, second @ weights[:, half:].T
    our_top, their_top = ours.max(axis=1), theirs.max(axis=1)
    ours, theirs = np.exp(ours - our_top[:, None]), np.exp(theirs - their_top[:, None])
    total = ours @ theirs.T
    if not total.min() > LEAST_TOTAL:
        i, j = counts.nonzero()
        return _pass(weights, np.column_stack([first[i], second[j], counts[i, j]]))
    share = counts / total
    out = np.zeros((len(weights) + 1, weights.shape[1]))
    out[:-1, :half] = (ours * (share @ theirs)).T @ first
    out[:-1, half:] = (theirs * (share.T @ ours)).T @ second
    out[-1, 0] = (counts * np.log(total)).sum() + counts.sum(axis=1) @ our_top + counts.sum(axis=0) @ their_top
    return out


def _direction(slope: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Where to go from a point with this slope, by the curvature that the last steps met (L-BFGS)."""
    way, shares = -slope, []
    for moved, turned in reversed(steps):
        shares.append((moved @ way) / (moved @ turned))
        way = way - shares[-1] * turned
    if steps:
        moved, turned = steps[-1]
        way = way * ((moved @ turned) / (turned @ turned))
    for (moved, turned), share in zip(steps, reversed(shares), strict=True):
        way = way + (share - (turned @ way) / (moved @ turned)) * moved
    return way


def minimize(loss: Loss, start: np.ndarray, iterations: int, tolerance: float) -> np.ndarray:
    """The point with the least ``loss``, as far as so many iterations lead or until they gain too little."""
    point, (value, slope) = start, loss(start)
    values, steps = [value], []
    for _ in range(iterations):
        if np.linalg.norm(slope) <= max(tolerance * abs(value), 1e-8):
            break
        way = _direction(slope, steps)
        descent = slope @ way
        low, high, length = 0.0, np.inf, 1.0 if steps else 1 / np.linalg.norm(way)
        for _ in range(TRIALS):
            there = point + length * way
            new_value, new_slope = loss(there)
            if not new_value <= value + 1e-4 * length * descent:
                high = length
            elif new_slope @ way < 0.9 * descent:
                low = length
            else:
                break
            length = (low + high) / 2 if high < np.inf else 2 * length
        if not new_value < value:
            break
        if (there - point) @ (new_slope - slope) > 0:
            steps = [*steps[1 - MEMORY :], (there - point, new_slope - slope)]
        point, value, slope = there, new_value, new_slope
        if max(values[-MEMORY:]) - value <= tolerance * abs(values[0]):
            break
        values.append(value)
    return point


def fit(estimator: LogisticRegression, rows: DataFrame, features: Sequence[str]) -> LogisticRegressionModel:
    """The model that ``estimator`` describes, with a class for every integer up to the largest label.

    ``rows`` hold the label, the ``features`` and the estimator's weight column.
    Penalties are on squares of coefficients alone (``elasticNetParam`` 0).
    """
    label, weight = F.col(estimator.getLabelCol()).cast("double"), F.col(estimator.getWeightCol())
    if estimator.getElasticNetParam():
        raise ValueError("elasticNetParam must be 0")
    values = [F.col(f).cast("double").alias(f) for f in features]
    rows = rows.select(label.alias("label"), *values, weight.alias("n"))
    # One row per class.
    sums = [F.sum(F.col(f) * F.col("n")) for f in features] + [F.sum(F.col(f) * F.col(f) * F.col("n")) for f in features]
    classes = np.array(rows.groupBy("label").agg(F.sum("n"), *sums).orderBy("label").collect(), float)
    if not len(classes):
        raise ValueError("there are no training rows")
    labels, counts = classes[:, 0].astype(int), classes[:, 1]
    if not np.isfinite(classes).all() or (labels != classes[:, 0]).any() or labels[0] < 0:
        raise ValueError("features must be finite, and labels integers from 0")
    size, width = counts.sum(), len(features)
    first, second = classes[:, 2 : 2 + width], classes[:, 2 + width :]
    mean = first.sum(axis=0) / size
    spreads = np.sqrt(np.maximum(second.sum(axis=0) / size - mean**2, 0) * size / max(size - 1, 1))
    scale = np.divide(1, spreads, out=np.zeros(width), where=spreads > 1e-9 * np.abs(mean))

    class_count = int(labels[-1]) + 1
    known = np.zeros((class_count, width + 1))
    known[labels] = np.column_stack([(first - counts[:, None] * mean) * scale, counts])
    start = np.zeros_like(known)
    start[:, -1] = np.log1p(known[:, -1])
    start[:, -1] -= start[:, -1].mean()
    penalty = np.append(np.full(width, estimator.getRegParam()), 0.0)

    # One task per core: a pass is short, and starting a task takes a good part of it.
    # Rows with the same first half meet, so that their blocks hold most pairs of halves.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    distinct = rows.groupBy(*features).agg(F.sum("n").alias("n")).repartition(cores, *features[: _half(width + 1)])
    packed = distinct.sortWithinPartitions(*features).mapInArrow(partial(_pack, mean=mean, scale=scale), "block binary")
    blocks = packed.rdd.map(lambda row: _grid(np.frombuffer(row.block).reshape(-1, width + 2), class_count)).persist(StorageLevel.MEMORY_AND_DISK)

    def loss(flat: np.ndarray) -> tuple[float, np.ndarray]:
        weights = flat.reshape(known.shape)
        by_row, by_grid = partial(_pass, weights), partial(_grid_pass, weights)
        found = blocks.map(lambda block: by_grid(block) if isinstance(block, tuple) else by_row(block)).reduce(np.add)
        value = (found[-1, 0] - (known * weights).sum()) / size + (penalty * weights**2).sum() / 2
        return value, ((found[:-1] - known) / size + penalty * weights).ravel()

    try:
        best = minimize(loss, start.ravel(), estimator.getMaxIter(), estimator.getTol()).reshape(known.shape)
    finally:
        blocks.unpersist()
    coefficients = best[:, :-1] * scale
    return _model(estimator, coefficients, best[:, -1] - coefficients @ mean)


def _model(estimator: LogisticRegression, coefficients: np.ndarray, intercepts: np.ndarray) -> LogisticRegressionModel:
    """An MLlib model with these coefficients, which saves, loads and predicts like a fitted one."""
    matrix = DenseMatrix(*coefficients.shape, coefficients.ravel(order="F"))
    name = "org.apache.spark.ml.classification.LogisticRegressionModel"
    parts = (estimator.uid, matrix, DenseVector(intercepts), len(intercepts), True)
    return estimator._copyValues(LogisticRegressionModel(LogisticRegressionModel._new_java_obj(name, *parts)))

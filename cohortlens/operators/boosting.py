"""Gradient-boosted regression trees whose passes go over binned feature values instead of rows.

Trees can't tell rows apart whose features fall into the same bins.  Those rows
become one, with their number and average label: equal features share every leaf,
and how labels differ among them is the same for each split.  The size of that
table is bounded by the bins, not by the training rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_PARTITION = 250_000  # by the data alone, so that every cluster adds up in the same order

Block = tuple[np.ndarray, np.ndarray, np.ndarray]  # bins by feature, weights, and what of the label is left to explain


def edges(values: np.ndarray, weights: np.ndarray, bins: int) -> np.ndarray:
    """Where to cut a feature's ascending values into so many bins at most, of similar weight."""
    middles = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return middles
    below = np.cumsum(weights)[:-1]
    wanted = np.arange(1, bins) * weights.sum() / bins
    return middles[np.unique(np.abs(below[:, None] - wanted).argmin(axis=0))]


def _all_edges(groups: DataFrame, features: Sequence[str], bins: int) -> list[np.ndarray]:
    """The edges of each feature, from the weights of all its values."""
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("feature"), F.col(f).alias("value")) for i, f in enumerate(features)]))
    counts = groups.select(pairs.alias("pair"), "n").groupBy("pair.feature", "pair.value").agg(F.sum("n").alias("n"))
    # Four significant digits keep apart what bins can, and bound the values that come to the driver.
    rounded = F.format_string("%.3e", "value").cast("double").alias("value")
    found = np.array(counts.groupBy("feature", rounded).agg(F.sum("n")).orderBy("feature", "value").collect(), float)
    return [edges(*found[found[:, 0] == i, 1:].T, bins) for i in range(len(features))]


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [column.to_numpy(zero_copy_only=False) for column in batch.columns]


def _codes(batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Each row's bins as one number, with its weight and weighted label."""
    for batch in batches:
        *features, n, total = _columns(batch)
        code = np.zeros(len(n), np.int64)
        for values, cut in zip(features, cuts, strict=True):
            code = code * (len(cut) + 1) + np.searchsorted(cut, values)
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(n), pa.array(total)], names=["code", "n", "total"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's rows, packed together in the order of their codes."""
    parts = [np.column_stack([c.view(np.int64) for c in _columns(batch)]) for batch in batches]
    if parts:
        rows = np.concatenate(parts)
        yield pa.RecordBatch.from_arrays([pa.array([rows[rows[:, 0].argsort()].tobytes()], pa.binary())], names=["block"])


def _block(packed: bytes, sizes: Sequence[int]) -> Block:
    code, n, total = np.frombuffer(packed, np.int64).reshape(-1, 3).T
    weights = n.copy().view(float)
    return np.array(np.unravel_index(code, sizes), np.int16), weights, total.copy().view(float) / weights


class Tree:
    """A full tree; the children of node i are 2i + 1 and 2i + 2.  A node without a split sends all rows left."""

    def __init__(self, depth: int) -> None:
        nodes = 2 ** (depth + 1) - 1
        self.depth = depth
        self.feature = np.zeros(nodes, np.int64)
        self.bin = np.full(nodes, np.iinfo(np.int16).max)  # the last one that goes left
        self.split = np.zeros(nodes, bool)
        self.stats = np.zeros((nodes, 3))  # weight, sum and sum of squares of the labels

    def places(self, bins: np.ndarray, level: int) -> np.ndarray:
        """The node of a level that each row comes to."""
        node, rows = np.zeros(bins.shape[1], np.int64), np.arange(bins.shape[1])
        for _ in range(level):
            node = 2 * node + 1 + (bins[self.feature[node], rows] > self.bin[node])
        return node

    def values(self) -> np.ndarray:
        """The average label at each node."""
        return np.divide(self.stats[:, 1], self.stats[:, 0], out=np.zeros(len(self.stats)), where=self.stats[:, 0] > 0)

    def grow(self, level: int, sums: np.ndarray, least_weight: float, least_gain: float) -> None:
        """Split the nodes of a level where that explains most; ``sums`` are by node, feature, bin and statistic."""
        first = 2**level - 1
        for at, found in enumerate(sums):
            node, whole = first + at, found[0].sum(axis=0)
            if not level:
                self.stats[0] = whole
            left = found.cumsum(axis=1)[:, :-1]
            right = whole - left
            fits = (left[..., 0] >= least_weight) & (right[..., 0] >= least_weight)
            explained = np.full(fits.shape, -np.inf)
            explained[fits] = (left[fits][:, 1] ** 2 / left[fits][:, 0] + right[fits][:, 1] ** 2 / right[fits][:, 0]) - whole[1] ** 2 / max(whole[0], 1)
            best = np.unravel_index(explained.argmax(), explained.shape)
            noise = 1e-12 * whole[2]
            if explained[best] > max(noise, least_gain * whole[0]):
                self.split[node], (self.feature[node], self.bin[node]) = True, best
                self.stats[2 * node + 1], self.stats[2 * node + 2] = left[best], right[best]
            else:
                self.stats[2 * node + 1] = self.stats[node]


def _sums(block: Block, tree: Tree, level: int, width: int) -> np.ndarray:
    """Weight, sum and sum of squares of what is left, by node of a level, feature and bin."""
    bins, weights, rest = block
    at = (tree.places(bins, level) - (2**level - 1)) * width
    amounts = (weights, weights * rest, weights * rest * rest)
    found = [[np.bincount(at + own, amount, 2**level * width) for amount in amounts] for own in bins]
    return np.array(found).reshape(len(bins), 3, 2**level, width).transpose(2, 0, 3, 1)


def _less(block: Block, tree: Tree, share: float) -> Block:
    """The block without what a tree explains."""
    bins, weights, rest = block
    return bins, weights, rest - share * tree.values()[tree.places(bins, tree.depth)]


def _grown(blocks: RDD, estimator: GBTRegressor, width: int, least_gain: float) -> Tree:
    tree = Tree(estimator.getMaxDepth())
    for level in range(tree.depth):
        sums = blocks.map(partial(_sums, tree=tree, level=level, width=width)).reduce(np.add)
        tree.grow(level, sums, max(estimator.getMinInstancesPerNode(), 1), least_gain)
    return tree


def fit(estimator: GBTRegressor, rows: DataFrame, features: Sequence[str]) -> GBTRegressionModel:
    """The model that ``estimator`` describes (squared loss, every row and feature for each tree).

    ``rows`` hold the label, the ``features`` and the estimator's weight column.
    """
    if estimator.getSubsamplingRate() != 1:
        raise ValueError("subsamplingRate must be 1")
    label, weight = F.col(estimator.getLabelCol()).cast("double"), F.col(estimator.getWeightCol()).cast("double")
    values = [F.col(f).cast("double").alias(f) for f in features]
    sums = [F.sum(weight).alias("n"), F.sum(weight * label).alias("total")]
    groups = rows.groupBy(*values).agg(*sums).persist(StorageLevel.MEMORY_AND_DISK)
    kept = []
    try:
        parts = -(-groups.count() // ROWS_PER_PARTITION)
        if not parts:
            raise ValueError("there are no training rows")
        cuts = _all_edges(groups, features, estimator.getMaxBins())
        sizes = [len(cut) + 1 for cut in cuts]
        coded = groups.mapInArrow(partial(_codes, cuts=cuts), "code long, n double, total double").repartition(parts, "code")
        packed = coded.groupBy("code").agg(F.sum("n"), F.sum("total")).mapInArrow(_pack, "block binary")
        blocks = packed.rdd.map(lambda row: _block(row.block, sizes)).persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(blocks)
        trees = []
        for step in range(estimator.getMaxIter()):
            # A later tree learns twice what is left, the slope of the squared loss.
            factor = 2 if step else 1
            trees.append(_grown(blocks, estimator, max(sizes), estimator.getMinInfoGain() / factor**2))
            for old in kept[:-1]:
                old.unpersist()
            explained = partial(_less, tree=trees[-1], share=factor * estimator.getStepSize() if step else 1.0)
            blocks = blocks.map(explained).persist(StorageLevel.MEMORY_AND_DISK)
            kept = [*kept[-1:], blocks]
    finally:
        groups.unpersist()
        for old in kept:
            old.unpersist()
    return _model(estimator, trees, cuts)


def _model(estimator: GBTRegressor, trees: list[Tree], cuts: list[np.ndarray]) -> GBTRegressionModel:
    """An MLlib model of these trees, which saves, loads and predicts like a fitted one."""
    jvm = SparkContext._active_spark_context._gateway.jvm
    spark, array = jvm.org.apache.spark, GBTRegressionModel._new_java_array
    # Each is looked up once: finding a class takes longer than making a node.
    inner, leaf, cut_at, double = spark.ml.tree.InternalNode, spark.ml.tree.LeafNode, spark.ml.tree.ContinuousSplit, jvm.double
    variance, single, several = spark.mllib.tree.impurity.VarianceCalculator, spark.ml.regression.DecisionTreeRegressionModel, spark.ml.regression.GBTRegressionModel

    def node(tree: Tree, at: int, scale: int) -> tuple[object, float]:
        """A node with all below it, and its impurity times its weight."""
        weight, total, squares = (tree.stats[at] * (1, scale, scale**2)).tolist()
        value, spread = total / weight, max(squares - total**2 / weight, 0.0)
        stats = variance(array([weight, total, squares], double), int(weight))
        if not tree.split[at]:
            return leaf(value, spread / weight, stats), spread
        (left, left_spread), (right, right_spread) = node(tree, 2 * at + 1, scale), node(tree, 2 * at + 2, scale)
        feature = int(tree.feature[at])
        split = cut_at(feature, float(cuts[feature][tree.bin[at]]))
        gain = (spread - left_spread - right_spread) / weight
        return inner(value, spread / weight, gain, left, right, split, stats), spread

    roots = [node(tree, 0, 2 if step else 1)[0] for step, tree in enumerate(trees)]
    weights = [estimator.getStepSize() if step else 1.0 for step in range(len(trees))]
    members = array([single(root, len(cuts)) for root in roots], single)
    model = several(estimator.uid, members, array(weights, double), len(cuts))
    return estimator._copyValues(GBTRegressionModel(model))

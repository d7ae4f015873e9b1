"""Model pipelines of BMI class and systolic pressure, and their training metrics.

Each target gets its own ``PipelineModel`` (feature assembler + estimator)
whose output columns carry the target's name, so both targets' models can
score the same table one after the other.  Boosted trees are fitted by MLlib, or
for large tables by ``operators.boosting``, logistic models by
``operators.logistic``; all are scored by MLlib.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import snap_prediction
from cohortlens.operators import boosting, logistic

FAMILIES = ("logistic", "gbt")

# A few thousand rows already keep several cores busy.  A larger table gets larger
# partitions first, as every pass of a fit starts a task for each.
ROWS_PER_PARTITION = 10_000
SMALL_PARTITIONS = 32
MOST_ROWS_PER_PARTITION = 1_000_000

# Equal rows of a larger table are fitted together, none weighing more than a row in so many.
LIGHTEST_SHARE = 1_000_000
WEIGHT = "weight"


def prediction_column(target: str) -> str:
    return f"{target}_prediction"


def _assembler(target: str, features: Sequence[str]) -> VectorAssembler:
    # A NULL feature is an error: training rows are filtered first, and
    # scoring only sees requests whose six fields all parsed.
    return VectorAssembler(inputCols=list(features), outputCol=f"{target}_features", handleInvalid="error")


def logistic_pipeline(target: str, features: Sequence[str] = schemas.FEATURES, **overrides) -> Pipeline:
    """Assembler + multinomial logistic regression treating each integer label as a class.

    Only the predicted class is output: with one class per pressure value the
    raw-score and probability vectors would be hundreds of values per row
    that no job reads.
    """
    params = {**schemas.LOGISTIC_PARAMS, **overrides}
    lr = LogisticRegression(
        featuresCol=f"{target}_features",
        labelCol=target,
        predictionCol=prediction_column(target),
        rawPredictionCol="",
        probabilityCol="",
        **params,
    )
    return Pipeline(stages=[_assembler(target, features), lr])


def gbt_pipeline(target: str, features: Sequence[str] = schemas.FEATURES, **overrides) -> Pipeline:
    """Assembler + gradient-boosted regression trees (squared loss) on the label value."""
    params = {**schemas.GBT_PARAMS, **overrides}
    gbt = GBTRegressor(
        featuresCol=f"{target}_features",
        labelCol=target,
        predictionCol=prediction_column(target),
        **params,
    )
    return Pipeline(stages=[_assembler(target, features), gbt])


def pipeline(family: str, target: str, **overrides) -> Pipeline:
    if family == "logistic":
        return logistic_pipeline(target, **overrides)
    if family == "gbt":
        return gbt_pipeline(target, **overrides)
    raise ValueError(f"unknown model family {family!r}; expected one of {FAMILIES}")


# Registered settings that each family takes, and their names in MLlib.
SETTINGS = {
    "logistic": {"max_iter": "maxIter", "reg_param": "regParam"},
    "gbt": {
        "max_iter": "maxIter",
        "max_depth": "maxDepth",
        "max_bins": "maxBins",
        "step_size": "stepSize",
        "subsampling_rate": "subsamplingRate",
        "seed": "seed",
    },
}


def overrides(family: str, params: Mapping[str, float | None]) -> dict[str, float]:
    """Settings of a registered run as arguments of ``pipeline``; those left NULL keep the family's defaults."""
    return {argument: params[name] for name, argument in SETTINGS[family].items() if params.get(name) is not None}


def label_ready(rows: DataFrame, target: str) -> DataFrame:
    """Cast the label to double, as the estimators expect."""
    return rows.withColumn(target, F.col(target).cast("double"))


def _pieces(groups: DataFrame, heaviest: int) -> DataFrame:
    """``groups`` of ``n`` rows each, cut into rows with a ``WEIGHT`` of at most ``heaviest``."""
    before = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(heaviest).cast("long")))
    weight = F.least(F.col("n") - F.col("before"), F.lit(heaviest)).cast("double")
    return groups.withColumn("before", before).withColumn(WEIGHT, weight).drop("n", "before")


def weighted(rows: DataFrame, target: str, *kept: str) -> DataFrame:
    """Training rows with a ``WEIGHT``; in a large table, equal rows become one that weighs as much as they do.

    Rows are equal in the target, the features and the ``kept`` columns; the others
    are dropped.  Traits take few values each and exam rows share those they borrow,
    so the result grows more slowly than the table.  A group is cut into several rows
    where it would outweigh the rest: boosted trees choose their bins from a sample.
    """
    heaviest = math.ceil(rows.count() / LIGHTEST_SHARE)
    if heaviest <= 1:
        return rows.withColumn(WEIGHT, F.lit(1.0))
    return _pieces(rows.groupBy(target, *schemas.FEATURES, *kept).agg(F.count(F.lit(1)).alias("n")), heaviest)


def averaged(rows: DataFrame, target: str) -> DataFrame:
    """Rows with a ``WEIGHT``; in a large table, rows with equal features become one with their average label.

    Trees with squared loss can't tell the two apart: equal features always share a
    leaf, and how labels differ among them is the same for every split.
    """
    if WEIGHT not in rows.columns:
        rows = rows.withColumn(WEIGHT, F.lit(1.0))
    heaviest = math.ceil((rows.agg(F.sum(WEIGHT)).first()[0] or 0) / LIGHTEST_SHARE)
    if heaviest <= 1:
        return rows
    label = F.sum(F.col(target) * F.col(WEIGHT)) / F.sum(WEIGHT)
    return _pieces(rows.groupBy(*schemas.FEATURES).agg(label.alias(target), F.sum(WEIGHT).cast("long").alias("n")), heaviest)


def partition_count(rows: int) -> int:
    """How many partitions so many training rows are dealt over."""
    small = min(math.ceil(rows / ROWS_PER_PARTITION), SMALL_PARTITIONS)
    return max(1, small, math.ceil(rows / MOST_ROWS_PER_PARTITION))


def spread(rows: DataFrame) -> DataFrame:
    """Deal training rows over ``partition_count`` partitions, the same ones on every cluster.

    Fitted trees depend on how rows are dealt and ordered, so both follow
    from the rows alone: neither cores nor input files play a part.
    """
    keys = ["id"] if "id" in rows.columns else rows.columns
    return rows.repartition(partition_count(rows.count()), *keys).sortWithinPartitions(*rows.columns)


def fit_logistic(estimator: LogisticRegression, training: DataFrame) -> LogisticRegressionModel:
    """Fit on rows that may have a ``WEIGHT``; without one, each counts once."""
    rows = training if WEIGHT in training.columns else training.withColumn(WEIGHT, F.lit(1.0))
    return logistic.fit(estimator, rows, schemas.FEATURES)


def fit(family: str, target: str, training: DataFrame, **overrides) -> PipelineModel:
    """Fit one target's pipeline on rows that already passed ``training_rows``."""
    estimator = pipeline(family, target, weightCol=WEIGHT, **overrides)
    rows = label_ready(training, target)
    if family == "logistic":
        assembler, regression = estimator.getStages()
        return PipelineModel([assembler, fit_logistic(regression, rows)])
    if WEIGHT not in rows.columns:
        rows = rows.withColumn(WEIGHT, F.lit(1.0))
    assembler, trees = estimator.getStages()
    if trees.getSubsamplingRate() == 1 and (rows.agg(F.sum(WEIGHT)).first()[0] or 0) > LIGHTEST_SHARE:
        return PipelineModel([assembler, boosting.fit(trees, rows, schemas.FEATURES)])
    rows = averaged(rows, target).persist()
    try:
        return estimator.fit(spread(rows))
    finally:
        rows.unpersist()


def fit_many(
    fits: Sequence[tuple[str, str, DataFrame]], parallelism: int = 4, **overrides
) -> list[PipelineModel]:
    """Fit independent (family, target, rows) pipelines, up to ``parallelism`` at a time.

    Each fit is a chain of short distributed passes with optimizer steps on
    the driver in between; submitting independent fits from several driver
    threads (as MLlib's model selection does) keeps the executors busy
    during those steps.  Results equal fitting one after the other.
    """
    return side_by_side([partial(fit, f, t, rows, **overrides) for f, t, rows in fits], parallelism)


def side_by_side(jobs: Sequence[Callable[[], PipelineModel]], parallelism: int = 4) -> list[PipelineModel]:
    """The results of independent fits, run from up to ``parallelism`` driver threads."""
    if len(jobs) <= 1 or parallelism <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(jobs))) as pool:
        return list(pool.map(lambda job: job(), jobs))


def score(models: dict[str, PipelineModel], rows: DataFrame) -> DataFrame:
    """Apply each target's model in turn; adds ``<target>_prediction`` columns.

    Scoring is a narrow map over the rows: no shuffle, and it works on a
    streaming DataFrame as well.
    """
    out = rows
    for model in models.values():
        out = model.transform(out)
    return out


def estimator_of(model: PipelineModel):
    return model.stages[-1]


def training_metrics_logistic(model: PipelineModel, training: DataFrame, target: str) -> DataFrame:
    """training_rows, classes, accuracy (predicted class equals label) in one pass."""
    scored = model.transform(label_ready(training, target))
    hit = F.col(prediction_column(target)) == F.col(target)
    return scored.agg(
        F.lit(target).alias("target"),
        F.count(F.lit(1)).alias("training_rows"),
        F.lit(int(estimator_of(model).numClasses)).alias("classes"),
        F.try_divide(F.count_if(hit).cast("double"), F.count(F.lit(1)).cast("double")).alias("accuracy"),
    )


def training_metrics_gbt(model: PipelineModel, training: DataFrame, target: str, snap: bool) -> DataFrame:
    """training_rows, trees, rmse and, when ``snap``, snapped accuracy, in one pass."""
    scored = model.transform(label_ready(training, target))
    pred = F.col(prediction_column(target))
    diff = pred - F.col(target)
    accuracy = (
        F.try_divide(F.count_if(snap_prediction(pred) == F.col(target)).cast("double"), F.count(F.lit(1)).cast("double"))
        if snap
        else F.lit(None).cast("double")
    )
    return scored.agg(
        F.lit(target).alias("target"),
        F.count(F.lit(1)).alias("training_rows"),
        F.lit(int(estimator_of(model).getNumTrees)).alias("trees"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        accuracy.alias("accuracy"),
    )


def fit_indexed_logistic(training: DataFrame, target: str = "bp", **overrides) -> PipelineModel:
    """Logistic model over only the label values that occur, mapped back to label values.

    A ``StringIndexer`` turns the observed values into dense class indices,
    so the model has as many classes as distinct values instead of the
    largest value plus one; ``IndexToString`` maps predictions back.
    """
    indexer = StringIndexer(inputCol=target, outputCol=f"{target}_index", stringOrderType="alphabetAsc")
    params = {**schemas.LOGISTIC_PARAMS, **overrides}
    lr = LogisticRegression(
        featuresCol=f"{target}_features",
        labelCol=f"{target}_index",
        predictionCol=f"{target}_index_prediction",
        rawPredictionCol="",
        probabilityCol="",
        weightCol=WEIGHT,
        **params,
    )
    indexer_model = indexer.fit(training)
    back = IndexToString(
        inputCol=f"{target}_index_prediction", outputCol=f"{target}_label_text", labels=indexer_model.labels
    )
    model = fit_logistic(lr, indexer_model.transform(training))
    return PipelineModel([indexer_model, _assembler(target, schemas.FEATURES), model, back])


def indexed_metrics(model: PipelineModel, training: DataFrame, target: str = "bp") -> DataFrame:
    """training_rows, classes (distinct label values), accuracy of mapped-back predictions."""
    scored = model.transform(training)
    predicted = F.col(f"{target}_label_text").cast("int")
    classes = len(model.stages[0].labels)
    return scored.agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.lit(classes).alias("classes"),
        F.try_divide(F.count_if(predicted == F.col(target)).cast("double"), F.count(F.lit(1)).cast("double")).alias(
            "accuracy"
        ),
    )

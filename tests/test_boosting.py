"""Boosted trees fitted on binned features predict what MLlib's own fit on the rows does."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.operators import boosting
from cohortlens.operators import models as ml


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up traits: few values each, so that every value has a bin of its own."""
    made = spark.range(3000).select(
        F.col("id").cast("string").alias("id"), *[F.pmod(F.xxhash64("id", F.lit(f)), F.lit(9)).cast("double").alias(f) for f in schemas.FEATURES]
    )
    label = 100 + 3 * F.col("age") - 2 * F.col("stress") * F.when(F.col("quality") > 4, 1).otherwise(0) + F.pmod(F.xxhash64("id"), F.lit(7))
    return made.withColumn("bp", label.cast("double")).persist()


def test_trees_on_bins_equal_trees_on_rows(spark, rows, monkeypatch, tmp_path):
    theirs = ml.fit("gbt", "bp", rows)
    monkeypatch.setattr(ml, "LIGHTEST_SHARE", 1000)
    ours = ml.fit("gbt", "bp", rows)
    ours.write().save(f"{tmp_path}/model")
    loaded = PipelineModel.load(f"{tmp_path}/model")
    assert loaded.stages[-1].getNumTrees == 30
    found = [np.array(m.transform(rows).orderBy("id").select("bp_prediction").collect())[:, 0] for m in (theirs, ours, loaded)]
    assert np.abs(found[0] - found[1]).max() < 1e-6
    assert (found[1] == found[2]).all()
    # Where two features part a node's rows alike, either may be chosen.
    assert np.abs(theirs.stages[-1].featureImportances.toArray() - loaded.stages[-1].featureImportances.toArray()).max() < 0.002


def test_bins_of_many_values_weigh_about_the_same():
    cuts = boosting.edges(np.arange(1000.0), np.ones(1000), 32)
    assert len(cuts) == 31
    assert np.diff(cuts).min() >= 31 and np.diff(cuts).max() <= 32
    assert boosting.edges(np.array([1.0, 2.0, 4.0]), np.ones(3), 32).tolist() == [1.5, 3.0]

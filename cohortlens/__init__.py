"""cohortlens: combine, profile and model health cohort tables with Spark.

The library reads two differently shaped health collections (a sleep and
lifestyle survey, a cardiology exam), recodes and imputes them into one typed
nine-column cohort table, measures how each trait moves with BMI class, trains
logistic and gradient-boosted models of BMI class and systolic pressure, and
scores whole tables of prediction requests.  It also monitors the served
predictions and the request feed.

Every function builds a Spark plan from DataFrames and ``pyspark.ml`` stages;
nothing collects a table to the driver, so the same code runs on a laptop or a
cluster.  The BMI codes mix two unrelated encodings (survey categories and
cholesterol bands), so correlations and predictions have no clinical meaning.

Subpackages:

* ``functions`` -- column expressions (recoding, text parsing, safe statistics)
* ``sources``   -- table readers and writers (Parquet, CSV, JSON-lines exports)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- end-to-end jobs over a folder of input tables
* ``streaming`` -- incremental jobs with restartable checkpoints
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

"""Watch the pressure errors of served models and alarm when a run's have risen for good.

Each micro-batch adds its sums per model run and day to a table, so state does not
grow beyond runs times days, and late entries count on their own day.  The alarm is
worked out from all days each time.  It follows from the entries alone, whatever
batches they came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import schemas
from cohortlens.operators.requests import utc_day
from cohortlens.sources import versions
from cohortlens.streaming.sinks import commit_batch, limited, prefer_rocksdb_state, read_batches, write_batch

BASELINE_ENTRIES = 500  # a run's first days, until they hold so many, set its usual error
TOLERATED = 1.1  # times the usual error that a day may show without adding to the excess
LIMIT = 50.0  # excess that raises the alarm

DAY_SUMS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("entries", T.LongType()),
        T.StructField("error", T.DoubleType()),
    ]
)


def day_sums(entries: DataFrame) -> DataFrame:
    """Entries with a known pressure and their summed absolute error, per run and UTC day."""
    error = F.abs(F.col("bp_prediction") - F.col("bp_label"))
    finite = F.abs("bp_prediction") < float("inf")  # false for NaN too, which sorts above all numbers
    known = entries.where(finite & F.col("bp_label").isNotNull())
    return known.groupBy("run_id", utc_day(F.col("scored_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum(error).alias("error")
    )


def alarms(days: DataFrame) -> DataFrame:
    """Per run: ``entries``, ``baseline`` error, ``peak`` of the excess and the day of the alarm.

    From the baseline on, each day adds how far its errors exceed the tolerated
    ones, in units of the baseline.  The excess never falls below zero, so it
    grows only while errors stay high.  ``days`` may hold several sums of a day.
    """
    by_day = days.groupBy("run_id", "day").agg(F.sum("entries").alias("entries"), F.sum("error").alias("error"))
    # A run has one row per day.
    run = Window.partitionBy("run_id")
    so_far = run.orderBy("day")
    before = F.sum("entries").over(so_far) - F.col("entries")
    first = before < BASELINE_ENTRIES
    enough = F.sum("entries").over(run) >= BASELINE_ENTRIES
    baseline = F.sum(F.when(first, F.col("error"))).over(run) / F.sum(F.when(first, F.col("entries"))).over(run)
    followed = by_day.withColumns({"first": first, "baseline": F.when(enough, baseline)})

    usable = F.col("baseline") > 0
    added = F.when(usable & ~F.col("first"), F.col("error") / F.col("baseline") - TOLERATED * F.col("entries")).otherwise(0.0)
    # A sum that is held at zero equals the plain sum less the lowest it has been.
    followed = followed.withColumn("total", F.sum(added).over(so_far))
    excess = F.col("total") - F.least(F.lit(0.0), F.min("total").over(so_far))
    followed = followed.withColumn("excess", F.when(usable, excess))
    return followed.groupBy("run_id").agg(
        F.sum("entries").alias("entries"),
        F.first("baseline").alias("baseline"),
        F.max("excess").alias("peak"),
        F.min(F.when(F.col("excess") > LIMIT, F.col("day"))).alias("alarm_day"),
    )


def update(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Add what is new in ``source`` and return the current alarms, also written as a new version of ``out_dir/alarms``.

    Progress lies in ``out_dir``, so a later call takes only new files.  An entry
    that comes again is not counted again.
    """
    prefer_rocksdb_state(spark)
    reader = limited(spark.readStream.schema(schemas.PREDICTION_LOG), files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        attempt = write_batch(day_sums(batch), f"{out_dir}/days", batch_id)
        commit_batch(batch.sparkSession, out_dir, batch_id, {"days": attempt})

    query = (
        reader.parquet(source)
        .dropDuplicates(["log_id"])
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    current = alarms(read_batches(spark, out_dir, "days", DAY_SUMS))
    path = versions.write_version(spark, f"{out_dir}/alarms", current.write.parquet, overwrite=True)
    return spark.read.schema(current.schema).parquet(path)

"""Keep the cohort table current as survey and exam documents arrive.

Two streaming queries, one per collection, each with its own checkpoint:

* survey documents become final cohort rows at once, and each batch also
  records its partial sums and counts of the four traits the heart rows
  borrow (one row per batch);
* exam documents are stored with their own values (banded cholesterol,
  pressure, sex, angina flag), without the borrowed traits.

Reading the table combines the stored heart rows with the current survey
means, a single row summed from the per-batch sums and broadcast to the heart
rows.  So every heart row reflects the means over all survey rows seen so
far the moment a survey batch commits, without rewriting heart rows when the
means move: an update of one row instead of all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import schemas
from cohortlens.functions import activity_proxy, band_cholesterol
from cohortlens.operators.harmonize import clean_sleep
from cohortlens.sources import versions
from cohortlens.streaming.sinks import commit_batch, limited, read_batches, write_batch

SLEEP_SUMS_SCHEMA = T.StructType(
    [
        T.StructField(name, dtype)
        for name, dtype in [
            ("activity_sum", T.LongType()),
            ("activity_n", T.LongType()),
            ("quality_sum", T.LongType()),
            ("quality_n", T.LongType()),
            ("duration_sum", T.DoubleType()),
            ("duration_n", T.LongType()),
            ("stress_sum", T.LongType()),
            ("stress_n", T.LongType()),
        ]
    ]
)

HEART_BASE_SCHEMA = T.StructType(
    [
        T.StructField("age", T.IntegerType()),
        T.StructField("bmi", T.DoubleType()),
        T.StructField("bp", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("exng", T.IntegerType()),
        T.StructField("id", T.StringType()),
    ]
)

def _start(stream: DataFrame, apply, checkpoint: str):
    return stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()


def update(
    spark: SparkSession,
    sleep_source: str,
    heart_source: str,
    out_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Apply every survey and exam document not yet applied to the cohort table at ``out_dir``."""

    def read(source: str, schema: T.StructType) -> DataFrame:
        return limited(spark.readStream.schema(schema), files_per_batch).parquet(source)

    sleep_dir, heart_dir = f"{out_dir}/sleep", f"{out_dir}/heart"

    def apply_sleep(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows_attempt = write_batch(clean_sleep(batch), f"{sleep_dir}/sleep_rows", batch_id)
            sums = batch.agg(
                F.sum("physical_activity_level").cast("long").alias("activity_sum"),
                F.count("physical_activity_level").alias("activity_n"),
                F.sum("quality_of_sleep").cast("long").alias("quality_sum"),
                F.count("quality_of_sleep").alias("quality_n"),
                F.sum("sleep_duration").alias("duration_sum"),
                F.count("sleep_duration").alias("duration_n"),
                F.sum("stress_level").cast("long").alias("stress_sum"),
                F.count("stress_level").alias("stress_n"),
            )
            sums_attempt = write_batch(sums, f"{sleep_dir}/sleep_sums", batch_id)
            commit_batch(batch.sparkSession, sleep_dir, batch_id, {"sleep_rows": rows_attempt, "sleep_sums": sums_attempt})
        finally:
            batch.unpersist()

    def apply_heart(batch: DataFrame, batch_id: int) -> None:
        base = batch.select(
            "age",
            band_cholesterol(F.col("chol")).alias("bmi"),
            F.col("trtbps").alias("bp"),
            F.col("sex").alias("gender"),
            "exng",
            "id",
        )
        attempt = write_batch(base, f"{heart_dir}/heart_rows", batch_id)
        commit_batch(batch.sparkSession, heart_dir, batch_id, {"heart_rows": attempt})

    queries = [
        _start(read(sleep_source, schemas.SLEEP_SURVEY), apply_sleep, f"{sleep_dir}/_checkpoint"),
        _start(read(heart_source, schemas.HEART_EXAM), apply_heart, f"{heart_dir}/_checkpoint"),
    ]
    for q in queries:
        q.awaitTermination()


def current_means(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row: the survey means over every survey row applied so far (NULL where no values)."""
    sums = read_batches(spark, f"{out_dir}/sleep", "sleep_sums", SLEEP_SUMS_SCHEMA)
    total = sums.agg(*[F.sum(c).alias(c) for c in SLEEP_SUMS_SCHEMA.fieldNames()])
    return total.select(
        F.try_divide(F.col("activity_sum").cast("double"), F.col("activity_n")).alias("activity_mean"),
        F.try_divide(F.col("quality_sum").cast("double"), F.col("quality_n")).cast("int").alias("quality_mean"),
        F.try_divide(F.col("duration_sum"), F.col("duration_n")).alias("duration_mean"),
        F.try_divide(F.col("stress_sum").cast("double"), F.col("stress_n")).cast("int").alias("stress_mean"),
    )


def cohort_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cohort table as of the last committed batches: survey rows plus heart rows with current means."""
    sleep_rows = read_batches(spark, f"{out_dir}/sleep", "sleep_rows", schemas.COHORT)
    heart = read_batches(spark, f"{out_dir}/heart", "heart_rows", HEART_BASE_SCHEMA)
    # ``current_means`` is a global aggregate: exactly one row.
    filled = heart.crossJoin(F.broadcast(current_means(spark, out_dir))).select(
        "age",
        "bmi",
        "bp",
        "gender",
        activity_proxy(F.col("exng"), F.col("activity_mean")).alias("exercise"),
        F.col("quality_mean").alias("quality"),
        F.col("duration_mean").alias("duration"),
        F.col("stress_mean").alias("stress"),
        "id",
    )
    return sleep_rows.unionByName(filled).select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.COHORT.fields]
    )


def published_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """``version`` and ``path`` of every published cohort table; the highest version is the newest."""
    return versions.all_versions(spark, f"{out_dir}/published")


def publish(spark: SparkSession, out_dir: str) -> DataFrame:
    """Write the current cohort table as the next Parquet version under ``out_dir/published`` and return it.

    Any reader can take the newest one: its path stands in the table
    ``out_dir/published/_versions``.  Older versions stay as they were written.
    """
    table = cohort_table(spark, out_dir)
    path = versions.write_version(spark, f"{out_dir}/published", table.write.parquet, overwrite=True)
    return spark.read.schema(table.schema).parquet(path)

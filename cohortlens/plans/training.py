"""Training jobs and the model registry that scoring jobs read from.

Training reads the cohort table once from a written Parquet copy (lineage
cut, so a lost executor never replays the harmonization), fits one model per
target, saves it under the shared folder, and records the run.  Saved models
are keyed by a fingerprint of the cohort rows: scoring jobs load the models
trained on the current cohort and train them only when none exist, and a
refresh job retrains exactly when the cohort changed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import schemas, workspace
from cohortlens.functions import snap_prediction
from cohortlens.operators import cohort_stats
from cohortlens.operators import harmonize as hz
from cohortlens.operators import models as ml
from cohortlens.operators import prediction_log as pl
from cohortlens.operators.requests import parse_requests
from cohortlens.plans.cohort import cohort_table
from cohortlens.plans.requests import PARSED_REQUESTS_SQL
from cohortlens.sources import tables

REGISTRY_JOB = "models"

REGISTRY_SCHEMA = T.StructType(
    [
        *schemas.MODEL_RUNS.fields,
        T.StructField("fingerprint", T.StringType()),
        T.StructField("model_path", T.StringType()),
        T.StructField("source_path", T.StringType()),
    ]
)


def written_cohort(spark: SparkSession, base: str, cohort: str | None = None) -> DataFrame:
    """The cohort table at ``cohort``, as ``harmonize_cohorts`` leaves it, or else written afresh and read back."""
    if cohort:
        return spark.read.schema(schemas.COHORT).parquet(cohort)
    return workspace.materialize(cohort_table(spark, base), workspace.run_folder(spark, "training_cohort"))


def fingerprint(cohort: DataFrame) -> str:
    """The text that stands for the cohort's rows; one aggregation pass."""
    return cohort_stats.fingerprint(cohort).first()["fingerprint"]


def cohort_fingerprint(spark: SparkSession, base: str) -> DataFrame:
    """Row count and fingerprint of the cohort table, to match saved models to the rows they were trained on."""
    return cohort_stats.fingerprint(cohort_table(spark, base))


def followup_training_rows(spark: SparkSession, base: str) -> DataFrame:
    """Scored requests with what follow-up found, as labelled rows for the next models."""
    valid = parse_requests(tables.score_requests(spark, base)).filter("is_valid")
    labelled = valid.join(pl.latest_labels(tables.prediction_log(spark, base)), "request_id")
    return labelled.select("request_id", "age", "bmi", "bp", "gender", "exercise", "quality", "duration", "stress")


def _new_model_folder(spark: SparkSession, family: str, key: str) -> str:
    return f"{workspace.job_folder(spark, REGISTRY_JOB)}/{family}/{key}/run-{uuid.uuid4().hex}"


def _fit_targets(family: str, cohort: DataFrame) -> dict[str, PipelineModel]:
    fitted = ml.fit_many([(family, t, hz.training_rows(cohort, t)) for t in schemas.TARGETS])
    return dict(zip(schemas.TARGETS, fitted))


def _left_out_note(cohort: DataFrame) -> str:
    """Rows each target's training left out, by reason, as a note for the run record (one small aggregation)."""
    parts = [
        f"{r.target}: {r.bad_label} bad label, {r.null_feature} null feature, {r.kept} kept"
        for r in cohort_stats.training_exclusions(cohort).collect()
    ]
    return "rows left out - " + "; ".join(parts)


def _record_run(
    spark: SparkSession,
    family: str,
    key: str,
    home: str,
    source: str,
    note: str | None = None,
    params: Mapping[str, object] | None = None,
    targets: Sequence[str] = schemas.TARGETS,
) -> None:
    if params is None:
        params = schemas.LOGISTIC_PARAMS if family == "logistic" else schemas.GBT_PARAMS
    row = (
        uuid.uuid4().int % (2**62),
        family,
        dt.datetime.now(dt.timezone.utc),
        list(targets),
        list(schemas.FEATURES),
        (
            params.get("maxIter"),
            params.get("maxDepth"),
            params.get("maxBins"),
            params.get("stepSize"),
            params.get("subsamplingRate"),
            params.get("regParam"),
            params.get("seed"),
        ),
        note,
        key,
        home,
        source.rstrip("/"),
    )
    record = spark.createDataFrame([row], REGISTRY_SCHEMA)
    # One new folder per record: jobs registering at the same time never share
    # an output folder (and its temporary files).
    record.write.mode("errorifexists").parquet(
        f"{workspace.job_folder(spark, REGISTRY_JOB)}/runs/record-{uuid.uuid4().hex}"
    )


def train_and_register(
    spark: SparkSession, family: str, cohort: DataFrame, source: str
) -> tuple[dict[str, PipelineModel], str]:
    """Fit both targets of ``family`` on ``cohort`` (built from tables at ``source``), save and record the run.

    The run record's notes give the rows each target left out, by reason.

    The run is recorded only after both models are saved, so a recorded run
    always points at complete models.
    """
    key = fingerprint(cohort)
    home = _new_model_folder(spark, family, key)
    models = _fit_targets(family, cohort)
    for t, m in models.items():
        m.write().save(f"{home}/{t}")
    _record_run(spark, family, key, home, source, _left_out_note(cohort))
    return models, home


def save_and_register(
    spark: SparkSession,
    name: str,
    models: Mapping[str, PipelineModel],
    cohort: DataFrame,
    source: str,
    note: str,
    params: Mapping[str, object] | None = None,
) -> str:
    """Save models chosen by other means than a family's defaults; ``saved_models`` finds them under ``name``."""
    key = fingerprint(cohort)
    home = _new_model_folder(spark, name, key)
    for target, model in models.items():
        model.write().save(f"{home}/{target}")
    _record_run(spark, name, key, home, source, note, params, list(models))
    return home


def registered_runs(spark: SparkSession) -> DataFrame:
    """Every run this library recorded (empty when none)."""
    path = f"{workspace.job_folder(spark, REGISTRY_JOB)}/runs"
    if not workspace.exists(spark, path):  # no run recorded yet
        return tables.empty(spark, REGISTRY_SCHEMA)
    return spark.read.schema(REGISTRY_SCHEMA).option("recursiveFileLookup", True).parquet(path)


def latest_run(spark: SparkSession, family: str, source: str | None = None, key: str | None = None):
    """The newest recorded run of ``family`` (for tables at ``source`` / cohort ``key``), or None.

    The registry has one row per training run, so this reads a small table.
    """
    cond = F.col("algorithm") == family
    if source is not None:
        cond = cond & (F.col("source_path") == source.rstrip("/"))
    if key is not None:
        cond = cond & (F.col("fingerprint") == key)
    return registered_runs(spark).filter(cond).orderBy(F.col("trained_at").desc()).first()


def load_models(path: str, targets: Sequence[str] = schemas.TARGETS) -> dict[str, PipelineModel]:
    return {t: PipelineModel.load(f"{path}/{t}") for t in targets}


def saved_models(spark: SparkSession, base: str, family: str) -> dict[str, PipelineModel]:
    """The newest registered models of ``family`` for the tables at ``base``.

    Scoring jobs only read the registry; deciding when the cohort changed
    enough to retrain is ``refresh_models_on_new_data``'s job.  When no run is
    registered yet, the models are trained once and registered.
    """
    run = latest_run(spark, family, source=base)
    if run is None:
        _, path = train_and_register(spark, family, written_cohort(spark, base), base)
        return load_models(path)
    return load_models(run["model_path"], run["label_columns"])


def saved_families(
    spark: SparkSession, base: str, families: Sequence[str] = ml.FAMILIES
) -> dict[str, dict[str, PipelineModel]]:
    """``saved_models`` of several families; those without a run are trained side by side on one cohort table."""
    missing = [family for family in families if latest_run(spark, family, source=base) is None]
    if missing:
        cohort = written_cohort(spark, base)
        ml.side_by_side([partial(train_and_register, spark, family, cohort, base) for family in missing])
    return {family: saved_models(spark, base, family) for family in families}


def train_logistic_models(spark: SparkSession, base: str, cohort: str | None = None) -> DataFrame:
    """Fit logistic models of BMI class and pressure, save them, report training rows, classes, accuracy."""
    table = written_cohort(spark, base, cohort)
    models, _ = train_and_register(spark, "logistic", table, base)
    parts = [ml.training_metrics_logistic(models[t], hz.training_rows(table, t), t) for t in schemas.TARGETS]
    return parts[0].unionByName(parts[1])


def train_gbt_models(spark: SparkSession, base: str, cohort: str | None = None) -> DataFrame:
    """Fit boosted trees of BMI class code and pressure, save them, report rows, trees, rmse, accuracy."""
    table = written_cohort(spark, base, cohort)
    models, _ = train_and_register(spark, "gbt", table, base)
    parts = [
        ml.training_metrics_gbt(models[t], hz.training_rows(table, t), t, snap=(t == "bmi"))
        for t in schemas.TARGETS
    ]
    return parts[0].unionByName(parts[1])


def fit_logistic_bp_indexed(spark: SparkSession, base: str, cohort: str | None = None) -> DataFrame:
    """Pressure logistic model over only the pressures that occur; reports rows, classes, accuracy."""
    rows = hz.training_rows(written_cohort(spark, base, cohort), "bp")
    model = ml.fit_indexed_logistic(rows, "bp")
    return ml.indexed_metrics(model, rows, "bp")


def score_training_rows(spark: SparkSession, base: str) -> DataFrame:
    """Boosted-tree predictions of BMI class and pressure for every BMI training row."""
    models = saved_models(spark, base, "gbt")
    rows = hz.training_rows(cohort_table(spark, base), "bmi")
    scored = ml.score(models, rows)
    return scored.select(
        "id",
        "bmi",
        "bp",
        F.col("bmi_prediction"),
        F.col("bp_prediction"),
        snap_prediction(F.col("bmi_prediction")).alias("bmi_snapped"),
    )


def holdout_split(rows: DataFrame, train_share: int = 80) -> tuple[DataFrame, DataFrame]:
    """Repeatable split by id hash: the same id always falls in the same part."""
    bucket = F.pmod(F.xxhash64(F.col("id")), F.lit(100))
    return rows.filter(bucket < train_share), rows.filter(bucket >= train_share)


def holdout_evaluation(spark: SparkSession, base: str, cohort: str | None = None) -> DataFrame:
    """Both model families judged on BMI training rows held out by id rather than on training rows.

    The split is by a hash of the id (about 80% / 20%), so it is repeatable
    and copies of a document fall on the same side.  Pressure models train on
    the training part's rows whose pressure is known.
    """
    table = written_cohort(spark, base, cohort)
    train, test = holdout_split(hz.training_rows(table, "bmi"))
    cases = [(family, t) for family in ml.FAMILIES for t in schemas.TARGETS]
    fitted = ml.fit_many([(family, t, hz.training_rows(train, t)) for family, t in cases])
    parts = []
    for (family, t), model in zip(cases, fitted):
        # Every held-out row is scored; a row whose pressure is unknown has no
        # error, so the mean absolute error skips it.
        eval_rows = ml.label_ready(test, t)
        pred = F.col(ml.prediction_column(t))
        scored = model.transform(eval_rows)
        accuracy = (
            F.try_divide(F.count_if(snap_prediction(pred) == F.col(t)).cast("double"), F.count(F.lit(1)).cast("double"))
            if t == "bmi"
            else F.lit(None).cast("double")
        )
        parts.append(
            scored.agg(
                F.lit(family).alias("model"),
                F.lit(t).alias("target"),
                F.count(F.lit(1)).alias("test_rows"),
                accuracy.alias("accuracy"),
                F.avg(F.abs(pred - F.col(t))).alias("mae"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def request_feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """Compare the traits submitted for scoring with the training cohort's, per feature."""
    cohort = hz.training_rows(cohort_table(spark, base), "bmi")
    requests = parse_requests(tables.score_requests(spark, base)).filter(F.col("is_valid"))
    c = cohort.agg(
        *[F.avg(F.col(f).cast("double")).alias(f"m_{f}") for f in schemas.FEATURES],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}") for f in schemas.FEATURES],
    )
    r = requests.agg(*[F.avg(F.col(f).cast("double")).alias(f"r_{f}") for f in schemas.FEATURES])
    # Two single-row aggregates: the cross join pairs one row with one row.
    both = c.crossJoin(r)
    entries = [
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f"m_{f}").alias("cohort_mean"),
            F.col(f"r_{f}").alias("request_mean"),
            F.col(f"s_{f}").alias("cohort_sd"),
            F.try_divide(F.col(f"r_{f}") - F.col(f"m_{f}"), F.col(f"s_{f}")).alias("shift"),
        )
        for f in schemas.FEATURES
    ]
    return both.select(F.inline(F.array(*entries)))


def refresh_models_on_new_data(spark: SparkSession, base: str, cohort: str | None = None) -> DataFrame:
    """Retrain and register both families when the cohort changed since their last registered run.

    Returns one row per family: the cohort fingerprint, whether it retrained,
    and where the current models live.  Scoring jobs pick the new run up
    because they load the newest registered run for the same tables.
    """
    table = written_cohort(spark, base, cohort)
    key = fingerprint(table)
    rows = []
    for family in ml.FAMILIES:
        current = latest_run(spark, family, source=base)
        retrained = current is None or current["fingerprint"] != key
        home = current["model_path"] if not retrained else train_and_register(spark, family, table, base)[1]
        rows.append((family, key, retrained, home))
    status = spark.createDataFrame(
        rows, "algorithm string, fingerprint string, retrained boolean, model_path string"
    )
    runs = tables.model_runs(spark, base).select("run_id", "algorithm", "trained_at")
    latest_known = runs.groupBy("algorithm").agg(
        F.max("trained_at").alias("previous_trained_at"), F.count(F.lit(1)).alias("known_runs")
    )
    return status.join(latest_known, "algorithm", "left")


def acceptance_criteria_check(
    spark: SparkSession, base: str, min_weighted_f1: float = 0.5, cohort: str | None = None
) -> DataFrame:
    """Decide whether models meet the accuracy-and-F1 acceptance criterion.

    Judged twice: on cohort rows held out from training (both families), and
    on the predictions each registered run served, against follow-up labels.
    A model passes when its BMI accuracy beats always predicting the most
    common class and its support-weighted F1 reaches ``min_weighted_f1``.
    """
    table = written_cohort(spark, base, cohort)
    train, test = holdout_split(hz.training_rows(table, "bmi"))
    frames = []
    fitted = ml.fit_many([(family, "bmi", train) for family in ml.FAMILIES])
    for family, model in zip(ml.FAMILIES, fitted):
        scored = model.transform(ml.label_ready(test, "bmi")).select(
            F.lit(f"{family} (held-out cohort rows)").alias("subject"),
            F.col("bmi").alias("bmi_label"),
            F.col("bmi_prediction"),
        )
        frames.append(scored)
    served = pl.distinct_entries(tables.prediction_log(spark, base)).select(
        F.concat(F.lit("run "), F.col("run_id").cast("string")).alias("subject"),
        "bmi_label",
        "bmi_prediction",
    )
    frames.append(served)
    allrows = frames[0]
    for f in frames[1:]:
        allrows = allrows.unionByName(f)
    outcome = pl.with_outcome(allrows).filter(F.col("evaluated"))
    per_class = []
    for k in schemas.BMI_CLASSES:
        lk = F.lit(float(k))
        per_class.append(
            F.struct(
                F.count_if(F.col("bmi_label") == lk).alias("support"),
                F.count_if(F.col("predicted") == lk).alias("predicted_rows"),
                F.count_if((F.col("bmi_label") == lk) & (F.col("predicted") == lk)).alias("tp"),
            )
        )
    agg = outcome.groupBy("subject").agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if(F.col("correct")).alias("correct"),
        F.array(*per_class).alias("classes"),
    )

    def f1_of(c):
        p = F.try_divide(c["tp"].cast("double"), c["predicted_rows"].cast("double"))
        r = F.try_divide(c["tp"].cast("double"), c["support"].cast("double"))
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    weighted = F.aggregate(
        F.col("classes"), F.lit(0.0), lambda acc, c: acc + c["support"].cast("double") * f1_of(c)
    ) / F.col("evaluated").cast("double")
    baseline = F.array_max(F.transform(F.col("classes"), lambda c: c["support"])).cast("double") / F.col(
        "evaluated"
    ).cast("double")
    accuracy = F.col("correct").cast("double") / F.col("evaluated").cast("double")
    return agg.select(
        "subject",
        "evaluated",
        accuracy.alias("accuracy"),
        baseline.alias("baseline_accuracy"),
        weighted.alias("weighted_f1"),
        ((accuracy > baseline) & (weighted >= F.lit(min_weighted_f1))).alias("meets_criterion"),
    )


FOLLOWUP_ROWS_SQL = f"""
WITH log AS (SELECT DISTINCT * FROM prediction_log),
bmi AS (
    SELECT request_id, bmi_label AS bmi FROM log WHERE bmi_label >= 0
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY scored_at DESC NULLS LAST, log_id DESC) = 1
),
bp AS (
    SELECT request_id, bp_label AS bp FROM log WHERE bp_label >= 0
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY scored_at DESC NULLS LAST, log_id DESC) = 1
)
SELECT request_id, age, bmi, bp, gender, exercise, quality, duration, stress
FROM ({PARSED_REQUESTS_SQL}) AS p LEFT JOIN bmi USING (request_id) LEFT JOIN bp USING (request_id)
WHERE is_valid AND (bmi IS NOT NULL OR bp IS NOT NULL)
"""

"""Evaluate served predictions against their follow-up labels.

The log may hold an entry twice (identical rows), so every statistic first
keeps one row per ``log_id``: a shuffle on a near-unique key, which spreads
evenly even when one model run serves most entries.  Per-run statistics then
group by run with map-side partial aggregation, so the hot run's rows are
summed on every executor before anything crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import class_or_null, share, snap_prediction


def distinct_entries(log: DataFrame) -> DataFrame:
    """One row per log_id (repeated log_ids are identical rows)."""
    return log.dropDuplicates(["log_id"])


def has_known_class() -> F.Column:
    """Whether the follow-up found a BMI class."""
    return F.col("bmi_label").isNotNull() & (F.col("bmi_label") >= 0)


def with_outcome(entries: DataFrame) -> DataFrame:
    """Add bmi_snapped, predicted (class or NULL), evaluated and correct flags."""
    snapped = snap_prediction(F.col("bmi_prediction"))
    evaluated = has_known_class()
    return entries.select(
        "*",
        snapped.alias("bmi_snapped"),
        class_or_null(snapped).alias("predicted"),
        evaluated.alias("evaluated"),
        (evaluated & F.coalesce(snapped == F.col("bmi_label"), F.lit(False))).alias("correct"),
    )


def evaluated_entries(log: DataFrame) -> DataFrame:
    """Distinct entries with a known follow-up class; the others leave before copies are removed."""
    return with_outcome(distinct_entries(log.filter(has_known_class())))


def utc_month(ts: F.Column) -> F.Column:
    """'YYYY-MM' of a timestamp in UTC, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return F.date_format(day, "yyyy-MM")


def snapped_predictions(log: DataFrame) -> DataFrame:
    """log_id, bmi_prediction, bmi_snapped for every distinct entry."""
    return with_outcome(distinct_entries(log)).select("log_id", "bmi_prediction", "bmi_snapped")


def correct_predictions(log: DataFrame) -> DataFrame:
    """Evaluated entries whose snapped prediction equals the follow-up label."""
    return (
        evaluated_entries(log)
        .filter(F.col("correct"))
        .select("log_id", "run_id", "bmi_snapped", "bmi_label")
    )


def _counts():
    return [
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("evaluated")).alias("evaluated"),
        F.count_if(F.col("correct")).alias("correct"),
    ]


def row_counts(log: DataFrame) -> DataFrame:
    """One row: entries, evaluated, correct."""
    return with_outcome(distinct_entries(log)).agg(*_counts())


def accuracy(log: DataFrame) -> DataFrame:
    """One row: correct / evaluated, NULL when nothing was evaluated."""
    return row_counts(log).select(share(F.col("correct"), F.col("evaluated")).alias("accuracy"))


def accuracy_by_run(log: DataFrame) -> DataFrame:
    """Per run: entries, evaluated, correct, accuracy."""
    agg = with_outcome(distinct_entries(log)).groupBy("run_id").agg(*_counts())
    return agg.withColumn("accuracy", share(F.col("correct"), F.col("evaluated")))


def accuracy_by_month(log: DataFrame) -> DataFrame:
    """Per run and UTC month of scored_at with evaluated entries: evaluated, correct, accuracy."""
    scored = evaluated_entries(log)
    agg = scored.groupBy("run_id", utc_month(F.col("scored_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("evaluated"), F.count_if(F.col("correct")).alias("correct")
    )
    return agg.withColumn("accuracy", share(F.col("correct"), F.col("evaluated")))


def confusion_matrix(log: DataFrame) -> DataFrame:
    """Evaluated entries per (run, follow-up class, predicted class or NULL)."""
    scored = evaluated_entries(log)
    return scored.groupBy("run_id", "bmi_label", "predicted").agg(F.count(F.lit(1)).alias("n_rows"))


def f1_by_class(log: DataFrame, classes: tuple[float, ...] = schemas.BMI_CLASSES) -> DataFrame:
    """Per run with evaluated entries and per class: support, predicted rows, TP, precision, recall, F1."""
    return class_scores(evaluated_entries(log), classes)


def class_scores(
    scored: DataFrame, classes: tuple[float, ...] = schemas.BMI_CLASSES, copies: str | None = None
) -> DataFrame:
    """``f1_by_class`` over rows with run_id, bmi_label and predicted, all of which count.

    A row counts as often as its column ``copies`` says, or once without one.

    One aggregation per run computes all classes' counts; an entry with no
    predicted class counts against recall only.
    """

    def count(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col(copies)).otherwise(0)) if copies else F.count_if(condition)

    entries = []
    for k in classes:
        lit_k = F.lit(float(k))
        entries.append(
            F.struct(
                lit_k.alias("bmi_class"),
                count(F.col("bmi_label") == lit_k).alias("support"),
                count(F.col("predicted") == lit_k).alias("predicted_rows"),
                count((F.col("bmi_label") == lit_k) & (F.col("predicted") == lit_k)).alias("true_positives"),
            )
        )
    per_class = scored.groupBy("run_id").agg(F.array(*entries).alias("c")).select("run_id", F.inline("c"))
    precision = share(F.col("true_positives"), F.col("predicted_rows"))
    recall = share(F.col("true_positives"), F.col("support"))
    with_pr = per_class.select("*", precision.alias("precision"), recall.alias("recall"))
    f1 = (
        F.when(F.col("precision").isNull() | F.col("recall").isNull(), F.lit(None).cast("double"))
        .when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0))
        .otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    )
    return with_pr.withColumn("f1", f1)


def weighted_f1(per_class: DataFrame) -> DataFrame:
    """Support-weighted and plain means of per-class F1 per run (NULL F1 counts as 0)."""
    f1 = F.coalesce(F.col("f1"), F.lit(0.0))
    return per_class.groupBy("run_id").agg(
        F.sum("support").alias("evaluated"),
        share(F.sum(F.col("support") * f1), F.sum("support")).alias("weighted_f1"),
        F.avg(f1).alias("macro_f1"),
    )


def bp_error_by_run(log: DataFrame) -> DataFrame:
    """Per run: n, mae, rmse, bias of bp_prediction against bp_label over entries with both."""
    pairs = distinct_entries(log.filter(F.col("bp_prediction").isNotNull() & F.col("bp_label").isNotNull()))
    diff = F.col("bp_prediction") - F.col("bp_label").cast("double")
    return pairs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(diff)).alias("mae"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        F.avg(diff).alias("bias"),
    )


def majority_class_baseline(log: DataFrame) -> DataFrame:
    """Per run: most common follow-up class (ties to the smallest), its share, the run's accuracy, beats."""
    scored = evaluated_entries(log)
    per_label = scored.groupBy("run_id", "bmi_label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("correct")).alias("hits")
    )
    # Largest count first, then smallest label: max over (n, -label).
    per_run = per_label.groupBy("run_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("bmi_label")).alias("neg_label"))).alias("top"),
        F.sum("n").alias("evaluated"),
        F.sum("hits").alias("correct"),
    )
    acc = share(F.col("correct"), F.col("evaluated"))
    base = share(F.col("top.n"), F.col("evaluated"))
    return per_run.select(
        "run_id",
        (-F.col("top.neg_label")).alias("majority_class"),
        base.alias("baseline_accuracy"),
        acc.alias("accuracy"),
        (acc > base).alias("beats"),
    )


def predicted_class_mix_by_month(log: DataFrame) -> DataFrame:
    """Per run, UTC month and predicted class (NULL = no class): entries and share of the month."""
    scored = with_outcome(distinct_entries(log))
    counts = scored.groupBy("run_id", utc_month(F.col("scored_at")).alias("month"), "predicted").agg(
        F.count(F.lit(1)).alias("entries")
    )
    # One row per (run, month, class): small after the aggregation, so this window is cheap.
    total = F.sum("entries").over(Window.partitionBy("run_id", "month"))
    return counts.withColumn("share", share(F.col("entries"), total))


def latest_prediction_per_request(log: DataFrame) -> DataFrame:
    """Per request_id, the entry with the greatest scored_at, ties to the greatest log_id."""
    w = Window.partitionBy("request_id").orderBy(F.col("scored_at").desc(), F.col("log_id").desc())
    ranked = log.select(
        "request_id", "log_id", "run_id", "scored_at", "bp_prediction", "bmi_prediction",
        F.row_number().over(w).alias("rank"),
    )
    return ranked.filter(F.col("rank") == 1).drop("rank")


def orphan_predictions(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct entries whose request_id is absent from the request feed.

    Both sides collapse their copies first (hash aggregation, reduced on
    every executor), so a request id repeated many times cannot pile into
    one join partition; the distinct request ids come out partitioned by
    request_id, which the anti join reuses.
    """
    entries = distinct_entries(log).select("log_id", "request_id", "run_id", "scored_at")
    known = requests.select("request_id").distinct()
    return entries.join(known, "request_id", "left_anti").select("log_id", "request_id", "run_id", "scored_at")


def run_comparison(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Each registered run's settings beside how its served predictions fared."""
    scored = with_outcome(distinct_entries(log))
    with_run = scored.join(runs.select("run_id", "trained_at"), "run_id", "inner")
    diff = F.col("bp_prediction") - F.col("bp_label").cast("double")
    has_bp = F.col("bp_prediction").isNotNull() & F.col("bp_label").isNotNull()
    per_run = with_run.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("entries"),
        share(F.count_if(F.col("correct")), F.count_if(F.col("evaluated"))).alias("bmi_accuracy"),
        F.avg(F.when(has_bp, F.abs(diff))).alias("bp_mae"),
        F.count_if(F.col("scored_at") < F.col("trained_at")).alias("early_entries"),
    )
    return runs.join(per_run, "run_id", "left").select(
        "run_id",
        "algorithm",
        "trained_at",
        F.col("params.max_iter").alias("max_iter"),
        F.col("params.max_depth").alias("max_depth"),
        F.coalesce(F.col("entries"), F.lit(0)).alias("entries"),
        "bmi_accuracy",
        "bp_mae",
        F.coalesce(F.col("early_entries"), F.lit(0)).alias("early_entries"),
    )


def error_by_group(log: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per run, ten-year age group and gender of the scored request: counts, accuracy and its gap to the run's.

    An entry whose request is unknown, or whose field did not parse, falls in
    the group NULL.
    """
    traits = parsed.select("request_id", (F.floor(F.col("age") / 10) * 10).alias("age_from"), "gender")
    entries = with_outcome(distinct_entries(log)).join(traits, "request_id", "left")
    error = F.abs(F.col("bp_prediction") - F.col("bp_label"))
    groups = entries.groupBy("run_id", "age_from", "gender").agg(*_counts(), F.avg(error).alias("bp_mae"))
    # A run's totals are sums over its few groups.
    of_run = Window.partitionBy("run_id")
    accuracy_of_run = share(F.sum("correct").over(of_run), F.sum("evaluated").over(of_run))
    accuracy = share(F.col("correct"), F.col("evaluated"))
    return groups.select(
        "run_id",
        "age_from",
        "gender",
        "entries",
        "evaluated",
        "correct",
        accuracy.alias("accuracy"),
        (accuracy - accuracy_of_run).alias("accuracy_gap"),
        "bp_mae",
    )


def latest_labels(log: DataFrame) -> DataFrame:
    """Per request with a usable follow-up label: ``bmi`` and ``bp``, each from the latest entry that has it."""
    newest = F.struct("scored_at", "log_id")
    usable = [F.coalesce(F.col(label) >= 0, F.lit(False)) for label in ("bmi_label", "bp_label")]
    return (
        log.filter(usable[0] | usable[1])
        .groupBy("request_id")
        .agg(
            F.max_by("bmi_label", F.when(usable[0], newest)).alias("bmi"),
            F.max_by("bp_label", F.when(usable[1], newest)).alias("bp"),
        )
    )

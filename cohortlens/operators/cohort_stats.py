"""Statistics over the cohort table: correlations, class balance, profiles, quantiles.

Each statistic is one aggregation pass.  Grouped statistics group by a
handful of small keys (source, BMI code), so every executor pre-aggregates
its rows and only small partial buffers cross the network, however skewed
the groups are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import pair_count, pearson, row_hash, share


def _rows(entries: Sequence[Column]) -> Column:
    """An array of structs that ``inline`` turns into rows."""
    return F.array(*entries)


def correlation_report(cohort: DataFrame, target: str = "bmi", traits: Sequence[str] = schemas.TRAITS) -> DataFrame:
    """Pearson correlation of ``target`` with each trait: (position, feature, corr)."""
    agg = cohort.agg(
        _rows(
            [
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(t).alias("feature"),
                    pearson(F.col(target).cast("double"), F.col(t).cast("double")).alias("corr"),
                )
                for i, t in enumerate(traits)
            ]
        ).alias("r")
    )
    return agg.select(F.inline("r"))


def correlation_by_group(
    cohort: DataFrame, group: str, target: str = "bmi", traits: Sequence[str] = schemas.TRAITS
) -> DataFrame:
    """Correlation of ``target`` with each trait within each value of ``group``: (group, feature, corr, pairs)."""
    agg = cohort.groupBy(group).agg(
        _rows(
            [
                F.struct(
                    F.lit(t).alias("feature"),
                    pearson(F.col(target).cast("double"), F.col(t).cast("double")).alias("corr"),
                    pair_count(F.col(target).cast("double"), F.col(t).cast("double")).alias("pairs"),
                )
                for t in traits
            ]
        ).alias("r")
    )
    return agg.select(group, F.inline("r"))


def pairwise_correlations(cohort: DataFrame, columns: Sequence[str] = schemas.NUMERIC_COLUMNS) -> DataFrame:
    """Correlation of every unordered column pair (x before y): (x, y, corr, pairs), one pass.

    Each row is expanded into one (x, y) record per pair and grouped by pair.
    One wide aggregate over all pairs would carry hundreds of buffer fields,
    more than whole-stage code generation compiles, and run interpreted; the
    long form keeps a small compiled aggregate with a map-side partial step
    over just one group per pair.
    """
    pairs = [(x, y) for i, x in enumerate(columns) for y in columns[i + 1 :]]
    records = F.array(
        *[
            F.struct(
                F.lit(x).alias("x"),
                F.lit(y).alias("y"),
                F.col(x).cast("double").alias("xv"),
                F.col(y).cast("double").alias("yv"),
            )
            for x, y in pairs
        ]
    )
    long = cohort.select(F.inline(records))
    return long.groupBy("x", "y").agg(
        pearson(F.col("yv"), F.col("xv")).alias("corr"), pair_count(F.col("yv"), F.col("xv")).alias("pairs")
    )


def class_counts(cohort_with_source: DataFrame, group: str = "source", label: str = "bmi") -> DataFrame:
    """Rows per (group, label) and their share of the group."""
    counts = cohort_with_source.groupBy(group, label).agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per (group, label): a handful of rows, so this window is tiny.
    total = F.sum("n_rows").over(Window.partitionBy(group))
    return counts.select(group, label, "n_rows", share(F.col("n_rows"), total).alias("share"))


def feature_profile(cohort_with_source: DataFrame, group: str = "source", label: str = "bmi") -> DataFrame:
    """Count, trait means and male share per (group, label)."""
    means = [F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in ("age", "bp", "exercise", "quality", "duration", "stress")]
    return cohort_with_source.groupBy(group, label).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *means,
        share(F.count_if(F.col("gender") == 0), F.count_if(F.col("gender").isin(0, 1))).alias("male_share"),
    )


def feature_quantiles(
    cohort: DataFrame,
    label: str = "bmi",
    features: Sequence[str] = ("age", "bp", "exercise", "quality", "duration", "stress"),
    probabilities: Sequence[float] = (0.1, 0.5, 0.9),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate percentiles of each feature within each ``label`` value.

    ``percentile_approx`` keeps a mergeable sketch per group, so a group
    holding a large share of rows is summarised on every executor before the
    sketches meet; rank error is at most n / ``accuracy``.  Results are values
    present in the group.
    """
    long = cohort.select(
        F.col(label),
        F.inline(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        ),
    )
    q = F.percentile_approx("value", list(probabilities), accuracy)
    agg = long.groupBy(label, "feature").agg(F.count("value").alias("n"), q.alias("q"))
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return agg.select(label, "feature", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def training_exclusions(
    cohort: DataFrame,
    targets: Sequence[str] = schemas.TARGETS,
    features: Sequence[str] = schemas.FEATURES,
) -> DataFrame:
    """Rows each target's training leaves out, by reason: (target, total, bad_label, null_feature, kept)."""
    any_null_feature = F.lit(False)
    for f in features:
        any_null_feature = any_null_feature | F.col(f).isNull()
    entries = []
    for t in targets:
        bad = F.col(t).isNull() | (F.col(t) < 0)
        entries.append(
            F.struct(
                F.lit(t).alias("target"),
                F.count(F.lit(1)).alias("total"),
                F.count_if(bad).alias("bad_label"),
                F.count_if(~bad & any_null_feature).alias("null_feature"),
                F.count_if(~bad & ~any_null_feature).alias("kept"),
            )
        )
    return cohort.agg(_rows(entries).alias("r")).select(F.inline("r"))


def fingerprint(cohort: DataFrame) -> DataFrame:
    """One row that stands for the bag of cohort rows: ``n_rows`` and ``fingerprint``.

    Row hashes are summed, so neither order nor storage matters.  Doubles are
    rounded to seven decimals first: the means that fill heart rows may differ
    beyond that when rows are added up in another order.
    """
    doubles = {f.name: F.round(f.name, 7) + F.lit(0.0) for f in schemas.COHORT.fields if f.dataType.typeName() == "double"}
    rows = cohort.select(*schemas.COHORT_COLUMNS).withColumns(doubles)
    total = F.coalesce(F.sum(row_hash(schemas.COHORT_COLUMNS).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))
    text = F.concat(F.lit("n"), F.count(F.lit(1)), F.lit("_h"), F.translate(total.cast("string"), "-", "m"))
    return rows.agg(F.count(F.lit(1)).alias("n_rows"), text.alias("fingerprint"))

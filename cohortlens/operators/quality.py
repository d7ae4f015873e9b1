"""Data-quality checks on the raw collections: nulls, repeats, doubtful values.

Documents sharing an id are exported copies; checks group by id once, with
per-row flags reduced by ``max`` so the aggregation runs in hash buffers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import (
    created_at_from_object_id,
    encode_bmi_category,
    encode_gender,
    extract_systolic,
    is_blank,
    row_hash,
)


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: table_name, column_name, n_rows, nulls, blanks (blank strings; 0 for other types)."""
    entries = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        blanks = F.count_if(is_blank(c)) if isinstance(f.dataType, T.StringType) else F.lit(0).cast("long")
        entries.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(c.isNull()).alias("nulls"),
                blanks.alias("blanks"),
            )
        )
    return df.agg(F.array(*entries).alias("r")).select(F.inline("r"))


def repeated_ids(df: DataFrame, collection: str, key: str = "id") -> DataFrame:
    """Ids found in two or more rows: copies, and whether all copies are equal in every column.

    Rows are compared by a hash of all their columns, so only ids and hashes
    are shuffled.  An id is identical when it has exactly one variant.
    """
    variants = df.groupBy(key, row_hash(df.columns).alias("variant")).agg(F.count(F.lit(1)).alias("n"))
    per_id = variants.groupBy(key).agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
    return per_id.filter(F.col("copies") >= 2).select(
        F.lit(collection).alias("collection"),
        F.col(key).alias("id"),
        F.col("copies").cast("long").alias("copies"),
        (F.col("variants") == 1).alias("identical"),
    )


def overview(df: DataFrame, collection: str, key: str = "id") -> DataFrame:
    """One row: rows, distinct ids, repeated rows, and the creation time span read from the ids."""
    per_id = df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
    created = created_at_from_object_id(F.col(key))
    return per_id.agg(
        F.lit(collection).alias("collection"),
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.col(key)).alias("distinct_ids"),
        (F.sum("copies") - F.count(F.col(key))).cast("long").alias("repeated_rows"),
        F.min(created).alias("first_created"),
        F.max(created).alias("last_created"),
    ).select(
        "collection",
        F.coalesce(F.col("n_rows"), F.lit(0).cast("long")).alias("n_rows"),
        "distinct_ids",
        F.coalesce(F.col("repeated_rows"), F.lit(0).cast("long")).alias("repeated_rows"),
        "first_created",
        "last_created",
    )


def flag_problems(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """Documents with at least one failing check, whole, with ``problems`` in check order."""
    problems = F.array_compact(F.array(*[F.when(failed, F.lit(code)) for code, failed in checks]))
    return df.withColumn("problems", problems).filter(F.size("problems") > 0)


def problem_report(flagged: DataFrame, checks: Sequence[tuple[str, Column]], key: str = "id") -> DataFrame:
    """Per flagged id: ``problems`` in check order and the number of ``copies``."""
    found = [F.max(F.array_contains("problems", code)).alias(f"f{i}") for i, (code, _) in enumerate(checks)]
    grouped = flagged.groupBy(key).agg(F.count(F.lit(1)).alias("copies"), *found)
    problems = F.array_compact(F.array(*[F.when(F.col(f"f{i}"), F.lit(code)) for i, (code, _) in enumerate(checks)]))
    return grouped.select(F.col(key).alias("id"), problems.alias("problems"), "copies")


def heart_checks() -> list[tuple[str, Column]]:
    """Problem codes of a heart document, in report order, with their conditions."""
    return [
        ("chol_missing", F.col("chol").isNull()),
        ("chol_zero", F.col("chol") == 0),
        ("exng_missing", F.col("exng").isNull()),
        ("exng_not_flag", F.col("exng").isNotNull() & ~F.col("exng").isin(0, 1)),
        ("sex_missing", F.col("sex").isNull()),
        ("age_missing", F.col("age").isNull()),
        ("trtbps_missing", F.col("trtbps").isNull()),
    ]


def sleep_checks() -> list[tuple[str, Column]]:
    """Problem codes of a sleep document, in report order, with their conditions."""
    return [
        ("bmi_category_unknown", encode_bmi_category(F.col("bmi_category")) == -1),
        ("blood_pressure_unreadable", extract_systolic(F.col("blood_pressure")).isNull()),
        ("gender_unknown", encode_gender(F.col("gender")) == -1),
        ("age_missing", F.col("age").isNull()),
        ("activity_missing", F.col("physical_activity_level").isNull()),
        ("quality_missing", F.col("quality_of_sleep").isNull()),
        ("duration_missing", F.col("sleep_duration").isNull()),
        ("stress_missing", F.col("stress_level").isNull()),
    ]


def repeat_participants(sleep: DataFrame) -> DataFrame:
    """Participants with two or more distinct answers: answers, category texts given, age span.

    One scan: distinct documents are reduced to (person, category text)
    groups, then to persons.  The list collected per person holds only the
    distinct texts that person gave.
    """
    # Rows sharing an id are copies, so distinct projected rows are distinct documents.
    docs = sleep.select("id", "person_id", "bmi_category", "age").distinct().filter(F.col("person_id").isNotNull())
    by_text = docs.groupBy("person_id", "bmi_category").agg(
        F.count(F.lit(1)).alias("n"), F.min("age").alias("lo"), F.max("age").alias("hi")
    )
    people = by_text.groupBy("person_id").agg(
        F.sum("n").alias("answers"),
        F.array_sort(F.collect_list("bmi_category")).alias("categories"),
        F.min("lo").alias("min_age"),
        F.max("hi").alias("max_age"),
    )
    return people.filter(F.col("answers") >= 2).select(
        "person_id", F.col("answers").cast("long").alias("answers"), "categories", "min_age", "max_age"
    )


def distinct_persons(sleep: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """Answers with a person id (exact) and an estimate of distinct persons.

    HyperLogLog++ with ``relative_sd`` 0.5%: a 2% error is four standard
    errors, and the sketch is a fixed-size buffer per executor.
    """
    return sleep.agg(
        F.count("person_id").alias("answers"),
        F.approx_count_distinct("person_id", relative_sd).cast("double").alias("persons"),
    )

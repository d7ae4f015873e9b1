"""Follow survey participants from one answer to the next.

A participant may give a large share of all answers, so answers are not gathered
by person.  They are sorted into ranges of similar size by person and time.  A
range looks back within itself, and its first answer looks at the last one of the
range before.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import created_at_from_object_id, encode_bmi_category, extract_systolic

# Column of the result -> column of the answers whose change it holds.
CHANGES = {
    "duration_change": "sleep_duration",
    "quality_change": "quality_of_sleep",
    "stress_change": "stress_level",
    "activity_change": "physical_activity_level",
    "heart_rate_change": "heart_rate",
    "bp_change": "bp",
}


def dated_answers(sleep: DataFrame) -> DataFrame:
    """Distinct survey documents of a known person, with the second they were created in."""
    wide = [F.col(name).cast("double" if name == "sleep_duration" else "long").alias(name) for name in CHANGES.values() if name != "bp"]
    rows = sleep.select(
        "person_id",
        F.unix_seconds(created_at_from_object_id(F.col("id"))).alias("created"),
        "id",
        *wide,
        extract_systolic(F.col("blood_pressure")).cast("long").alias("bp"),
        encode_bmi_category(F.col("bmi_category")).alias("bmi"),
    )
    return rows.where("person_id is not null and created is not null").distinct()


def with_previous(rows: DataFrame, group: str, order: list[str], ranges: int) -> DataFrame:
    """``rows`` with ``previous``, a struct of the row before it in its ``group`` by ``order``, or NULL.

    Rows are dealt over ``ranges`` tasks by group and order, however large a group is.
    """
    key = [group, *order]
    located = rows.repartitionByRange(ranges, *key).withColumn("range", F.spark_partition_id())
    # Read twice below, and range numbers must not change in between.
    located = located.checkpoint()
    whole = F.struct(*rows.columns)
    # One row per range: small enough to send to all tasks.
    last = located.groupBy("range").agg(F.max_by(whole, F.struct(*key)).alias("last"))
    before = last.select("range", F.lag("last").over(Window.orderBy("range")).alias("before"))
    inside = F.lag(whole).over(Window.partitionBy("range", group).orderBy(*order))
    carried = F.when(F.col(f"before.{group}") == F.col(group), F.col("before"))
    return located.withColumn("inside", inside).join(F.broadcast(before), "range").select(*rows.columns, F.coalesce("inside", carried).alias("previous"))


def changes(sleep: DataFrame, rows_per_range: int = 1_000_000) -> DataFrame:
    """One row per answer that its person gave after another: what changed since the one directly before.

    Answers are ordered by creation second, then id.  A change is NULL if either value is.
    """

    def change(column: str) -> Column:
        return F.col(column) - F.col(f"previous.{column}")

    ranges = max(1, math.ceil(sleep.count() / rows_per_range))
    followed = with_previous(dated_answers(sleep), "person_id", ["created", "id"], ranges).where("previous is not null")
    return followed.select(
        "person_id",
        "id",
        F.col("previous.id").alias("previous_id"),
        (change("created") / 86_400).alias("days"),
        *(change(column).alias(name) for name, column in CHANGES.items()),
        F.col("previous.bmi").alias("bmi_from"),
        F.col("bmi").alias("bmi_to"),
    )

"""Type, validate and summarise the prediction-request feed.

A request is delivered twice as an identical row now and then, so every job
keeps one row per request_id first: a shuffle on a near-unique key, even
when one kiosk posts a large share of the feed.  Per-client statistics then
group with map-side partial aggregation.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import is_blank, parse_double, parse_int, row_hash, strip_edges

PARSED_COLUMNS = ("request_id", "client_id", "received_at", *schemas.REQUEST_FIELDS, "is_valid")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id.

    A repeated request id is an identical repeated row, so removing whole-row
    duplicates keeps exactly one row per id.  It runs as a hash aggregation
    keyed on the row; keeping the first row per id would fall back to a
    sort-based aggregation because of the text columns.
    """
    return requests.distinct()


def distinct_values(requests: DataFrame, *wanted: Column | str) -> DataFrame:
    """``wanted`` for one of each repeated request; a row hash stands in for the columns left out."""
    narrow = requests.select(F.col("request_id").alias("_id"), row_hash(requests.columns).alias("_row"), *wanted)
    return narrow.distinct().drop("_id", "_row")


def typed_field(name: str, raw: Column) -> Column:
    """The typed value of form field ``name``, NULL when it does not parse."""
    return parse_int(raw) if name in schemas.REQUEST_INTEGER_FIELDS else parse_double(raw)


def all_typed(fields: list[Column]) -> Column:
    """Whether every form field parsed."""
    return reduce(Column.__and__, [field.isNotNull() for field in fields])


def parse_fields(requests: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Type the six form fields and add ``is_valid`` (all six parse).

    Ranges are not checked: out-of-range values stay valid and get scored.
    With ``keep_raw`` the raw texts stay as ``raw_<field>`` columns.
    """
    typed = [typed_field(f, F.col(f)).alias(f) for f in schemas.REQUEST_FIELDS]
    raw = [F.col(f).alias(f"raw_{f}") for f in schemas.REQUEST_FIELDS] if keep_raw else []
    out = requests.select("request_id", "client_id", "received_at", *typed, *raw)
    return out.withColumn("is_valid", all_typed([F.col(f) for f in schemas.REQUEST_FIELDS]))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests with typed fields and ``is_valid``."""
    typed = [typed_field(f, F.col(f)).alias(f) for f in schemas.REQUEST_FIELDS]
    rows = distinct_values(requests, "request_id", "client_id", "received_at", *typed)
    return rows.withColumn("is_valid", all_typed([F.col(f) for f in schemas.REQUEST_FIELDS]))


def quarantine_rows(parsed_with_raw: DataFrame) -> DataFrame:
    """Invalid requests with the names of failing fields and the raw field texts."""
    bad = F.array_compact(
        F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in schemas.REQUEST_FIELDS])
    )
    raw = F.array(*[F.col(f"raw_{f}") for f in schemas.REQUEST_FIELDS])
    return parsed_with_raw.filter(~F.col("is_valid")).select(
        "request_id", "client_id", "received_at", bad.alias("bad_fields"), raw.alias("raw")
    )


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Distinct invalid requests, naming the fields at fault."""
    return quarantine_rows(parse_fields(distinct_requests(requests), keep_raw=True))


def is_missing(raw: Column) -> Column:
    """A form field the client left out: NULL, blank, or the 'Anonymous' marker."""
    return raw.isNull() | is_blank(raw) | (strip_edges(raw) == F.lit(schemas.MISSING_FIELD_MARKER))


def validation_summary(requests: DataFrame) -> DataFrame:
    """Per form field: requests, missing, unparseable (fails to parse but not missing)."""
    flags = []
    for f in schemas.REQUEST_FIELDS:
        missing = is_missing(F.col(f))
        fails = typed_field(f, F.col(f)).isNull()
        flags += [missing.alias(f"missing_{f}"), (fails & ~missing).alias(f"unparseable_{f}")]
    d = distinct_values(requests, *flags)
    entries = [
        F.struct(
            F.lit(f).alias("field"),
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col(f"missing_{f}")).alias("missing"),
            F.count_if(F.col(f"unparseable_{f}")).alias("unparseable"),
        )
        for f in schemas.REQUEST_FIELDS
    ]
    return d.agg(F.array(*entries).alias("r")).select(F.inline("r"))


def by_client(requests: DataFrame) -> DataFrame:
    """Per client (NULL is one group): requests, invalid, first and last received_at."""
    valid = all_typed([typed_field(f, F.col(f)) for f in schemas.REQUEST_FIELDS]).alias("is_valid")
    parsed = distinct_values(requests, "client_id", "received_at", valid)
    return parsed.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("is_valid")).alias("invalid"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def late_requests(
    requests: DataFrame, threshold_seconds: float = 3600.0, rows_per_range: int = 1_000_000
) -> DataFrame:
    """Requests submitted well before earlier-arriving ones, with how late each was.

    The greatest ``received_at`` among requests with a smaller request_id (ids
    rise with arrival) is a running maximum over the whole feed.  Copies
    collapse first; then ids are cut into ranges of about ``rows_per_range``
    rows at sampled boundaries, so ids far apart or in bursts still share out
    evenly.  Each range's maximum is carried forward over the small table of
    ranges, and the maximum inside a range is a window of its own.
    """
    present = requests.filter(F.col("received_at").isNotNull())
    ranges = max(1, math.ceil(present.count() / rows_per_range))
    located = in_id_ranges(present.select("request_id", "client_id", "received_at").distinct(), ranges)
    # Read twice below, so computed once; a lost executor does not replay it either.
    located = located.checkpoint()
    carried = (
        located.groupBy("range")
        .agg(F.max("received_at").alias("range_high"))
        .select(
            "range",
            F.max("range_high")
            .over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
            .alias("before_high"),
        )
    )
    earlier = Window.partitionBy("range").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    high = F.greatest(F.col("before_high"), F.max("received_at").over(earlier))
    lateness = (F.unix_micros(high) - F.unix_micros(F.col("received_at"))) / F.lit(1_000_000.0)
    scored = located.join(carried, "range").select(
        "request_id", "client_id", "received_at", lateness.alias("lateness_seconds")
    )
    return scored.filter(F.col("lateness_seconds") > F.lit(threshold_seconds))


def in_id_ranges(requests: DataFrame, ranges: int) -> DataFrame:
    """Rows with ``range``, the number of the contiguous id range they fall in, all of similar size."""
    return requests.repartitionByRange(ranges, "request_id").withColumn("range", F.spark_partition_id())

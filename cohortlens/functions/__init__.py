"""Column expressions: recoding, strict text parsing and NULL-safe statistics."""

from cohortlens.functions.codes import (
    activity_proxy,
    band_cholesterol,
    class_or_null,
    encode_bmi_category,
    encode_gender,
    encode_text,
    extract_systolic,
    recode_int,
    snap_prediction,
)
from cohortlens.functions.stats import pair_count, pearson, row_hash, share
from cohortlens.functions.text import (
    created_at_from_object_id,
    is_blank,
    parse_double,
    parse_int,
    strip_edges,
)

__all__ = [
    "activity_proxy",
    "band_cholesterol",
    "class_or_null",
    "created_at_from_object_id",
    "encode_bmi_category",
    "encode_gender",
    "encode_text",
    "extract_systolic",
    "is_blank",
    "pair_count",
    "parse_double",
    "parse_int",
    "pearson",
    "recode_int",
    "row_hash",
    "share",
    "snap_prediction",
    "strip_edges",
]

"""Strict parsing of typed values out of free text, as native Spark expressions.

Spark's own casts are lenient in places (they accept exponents, 'NaN', trailing
type letters, and round under some engines), so each parser first checks the
text against an explicit pattern and only then casts.  Patterns use ``[0-9]``
so that only ASCII digits count; full-width digits fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spaces, tabs and line breaks removed from both ends of a field.
EDGE_CHARACTERS = " \t\r\n"
# An optional sign followed by ASCII digits.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# An optional sign, ASCII digits with at most one '.', at least one digit.
DECIMAL_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Eight hexadecimal digits.
HEX8_TEXT = r"\A[0-9a-fA-F]{8}\z"


def strip_edges(text: Column) -> Column:
    """Remove spaces, tabs and line breaks from both ends; NULL stays NULL."""
    return F.btrim(text, F.lit(EDGE_CHARACTERS))


def parse_int(text: Column) -> Column:
    """32-bit integer from text such as ' +42 '; NULL when it does not parse or overflows."""
    s = strip_edges(text)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Double from plain decimal text such as '7.5' or '-.5'; NULL otherwise."""
    s = strip_edges(text)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def is_blank(text: Column) -> Column:
    """True for empty or whitespace-only text, false otherwise (NULL stays NULL)."""
    return strip_edges(text) == F.lit("")


def created_at_from_object_id(object_id: Column) -> Column:
    """Creation time encoded in the first 8 hex digits of a document id (seconds since epoch)."""
    head = F.substring(object_id, 1, 8)
    return F.when(head.rlike(HEX8_TEXT), F.timestamp_seconds(F.conv(head, 16, 10).cast("long")))

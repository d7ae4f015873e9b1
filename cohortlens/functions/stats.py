"""Aggregate expressions that stay defined on degenerate data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(y: Column, x: Column) -> Column:
    """Pearson correlation over rows where both are non-NULL.

    Built from the co-moment aggregates so that a constant column or fewer
    than two pairs give NULL instead of a division-by-zero error (``corr``
    raises under ANSI mode).  One pass, partial aggregation on every executor.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def pair_count(y: Column, x: Column) -> Column:
    """Number of rows where both columns are non-NULL."""
    return F.regr_count(y, x)


def share(part: Column, whole: Column) -> Column:
    """part / whole as a double, NULL when whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def row_hash(columns: Iterable[str]) -> Column:
    """A 64-bit hash of a row's ``columns``; NULLs count, so values can't move between columns unseen."""
    parts = []
    for name in columns:
        column = F.col(f"`{name}`")
        parts += [column, column.isNull()]
    return F.xxhash64(*parts)

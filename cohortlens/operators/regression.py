"""Ordinary least squares from sums of products, gathered in one pass over the rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Traits count as dependent if a combination of them, each scaled to unit spread, varies less than this.
LEAST_SPREAD = 1e-10
COEFFICIENTS = "term string, n long, coefficient double, std_error double, t_value double, r_squared double"


def product_sums(rows: DataFrame, columns: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means, and sums of products of deviations from the means."""
    values = rows.select(*(F.col(c).cast("double").alias(c) for c in columns))
    # Any row's values do as an origin; sums around them lose no digits to large means.
    origin = values.first()
    if origin is None:
        return 0, np.zeros(len(columns)), np.zeros((len(columns), len(columns)))
    moved = [F.col(c) - F.lit(origin[c]) for c in columns]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = values.agg(F.count(F.lit(1)), *map(F.sum, moved), *(F.sum(moved[i] * moved[j]) for i, j in pairs)).first()
    n, totals = sums[0], np.array(sums[1 : len(columns) + 1])
    products = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(pairs, sums[len(columns) + 1 :]):
        products[i, j] = products[j, i] = total - totals[i] * totals[j] / n
    return n, totals / n + np.array(list(origin)), products


def least_squares(rows: DataFrame, target: str, traits: Sequence[str]) -> DataFrame:
    """Coefficient, classical standard error and t value of a constant and of each trait.

    ``rows`` hold no NULL in these columns.  All but ``term`` and ``n`` are NULL if
    too few rows are left to judge errors, the target is constant, or the traits
    are linearly dependent.
    """
    n, means, products = product_sums(rows, [*traits, target])
    terms, free = ["constant", *traits], n - len(traits) - 1
    spread = np.sqrt(np.maximum(np.diag(products), 0))
    solved = None
    if free > 0 and (spread > LEAST_SPREAD * np.abs(means)).all() and (spread > 0).all():
        scaled = products / np.outer(spread, spread)
        among, with_target = scaled[:-1, :-1], scaled[:-1, -1]
        if np.linalg.eigvalsh(among)[0] > LEAST_SPREAD:
            solved = np.linalg.inv(among), with_target
    if solved is None:
        table = [(term, n, None, None, None, None) for term in terms]
        return rows.sparkSession.createDataFrame(table, COEFFICIENTS)

    inverse, with_target = solved
    unexplained = max(1 - with_target @ inverse @ with_target, 0.0)
    slopes = inverse @ with_target * spread[-1] / spread[:-1]
    variance = unexplained * products[-1, -1] / free
    inverse = inverse / np.outer(spread[:-1], spread[:-1])
    errors = np.sqrt(variance * np.array([1 / n + means[:-1] @ inverse @ means[:-1], *np.diag(inverse)]))
    coefficients = np.array([means[-1] - slopes @ means[:-1], *slopes])
    table = [
        (term, n, float(c), float(e), float(c / e) if e else None, float(1 - unexplained))
        for term, c, e in zip(terms, coefficients, errors, strict=True)
    ]
    return rows.sparkSession.createDataFrame(table, COEFFICIENTS)

"""Compress vectors into short codes with codebooks found by active-entry Lloyd rounds.

A vector of integers is cut into equal parts, and each part is replaced by the
index of the nearest entry in the codebook of its position.  A Lloyd round
assigns all parts, then moves every entry to the mean of its parts.

Every part remembers its entry and the exact distance to it.  If that entry did
not move, no other unmoved entry can have become nearer, so the part is compared
with the moved entries alone.  Only parts whose own entry moved look at the whole
codebook.  All arithmetic is on integers, so codes do not depend on how rows are
dealt over tasks.

Each round leaves a table with the state of all parts and a row of sums per task.
Only codebooks pass through the driver, and they do not grow with the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cohortlens.workspace import materialize, run_folder

SCALE = 1024  # units per 1.0 of a component
PARTS, ENTRIES, ROUNDS = 4, 256, 4
LARGEST = 1 << 17  # bound of a component, as larger errors may not fit a long
SLICE_ROWS = 4096  # compared with a codebook at once: 8 MB of distances


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every part (row) to every entry."""
    largest = max(int(np.abs(x).max(initial=0)) for x in (parts, entries))
    # Doubles are exact for integers below 2^53; larger ones are rare and take Python's integers.
    kind = np.float64 if 4 * parts.shape[1] * largest**2 < 1 << 53 else object
    a, b = parts.astype(kind), entries.astype(kind)
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the entry nearest to each part, the lowest of equally near ones, and its distance."""
    distances = squared_distances(parts, entries)
    codes = distances.argmin(axis=1)
    return codes, distances[np.arange(len(parts)), codes].astype(np.int64)


def reassign(
    parts: np.ndarray, codes: np.ndarray, distances: np.ndarray, entries: np.ndarray, moved: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """What ``nearest`` finds, for parts with known codes and distances since when only ``moved`` entries changed."""
    codes, distances = codes.astype(np.int64), distances.copy()
    lost = moved[codes]
    active, fixed = np.flatnonzero(moved), np.flatnonzero(~lost)
    if len(active) and len(fixed):
        at, far = nearest(parts[fixed], entries[active])
        at = active[at]
        closer = (far < distances[fixed]) | ((far == distances[fixed]) & (at < codes[fixed]))
        codes[fixed[closer]], distances[fixed[closer]] = at[closer], far[closer]
    if lost.any():
        codes[lost], distances[lost] = nearest(parts[lost], entries)
    return codes, distances


def _assign(state: DataFrame, books: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """``state`` with the codes and distances of all parts under ``books``, and a row of ``sums`` per task.

    ``books`` has the axes position, entry and component.  ``moved`` marks the
    entries that changed since the codes in ``state``; without it there are none yet.
    """
    positions, entries, width = books.shape
    schema = to_arrow_schema(state.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((positions, entries, width + 1), np.int64)
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(start, SLICE_ROWS)

                def column(name: str, shape: tuple) -> np.ndarray:
                    return batch.column(name).flatten().to_numpy().reshape(batch.num_rows, positions, *shape)

                parts = column("parts", (width,))
                codes, distances = np.zeros((2, batch.num_rows, positions), np.int64)
                for p in range(positions):
                    if moved is None:
                        codes[:, p], distances[:, p] = nearest(parts[:, p], books[p])
                    else:
                        known = column("codes", ())[:, p], column("distances", ())[:, p]
                        codes[:, p], distances[:, p] = reassign(parts[:, p], *known, books[p], moved[p])
                    for i in range(width):
                        sums[p, :, i] += np.bincount(codes[:, p], parts[:, p, i], entries).astype(np.int64)
                    sums[p, :, width] += np.bincount(codes[:, p], minlength=entries)
                ends = pa.array(np.arange(0, codes.size + 1, positions, dtype=np.int32))
                found = {
                    "codes": pa.ListArray.from_arrays(ends, codes.ravel().astype(np.int32)),
                    "distances": pa.ListArray.from_arrays(ends, distances.ravel()),
                }
                columns = [found.get(field.name, batch.column(field.name)).cast(field.type) for field in schema]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)
        last = [pa.array([sums.ravel()] if field.name == "sums" else [None], field.type) for field in schema]
        yield pa.RecordBatch.from_arrays(last, schema=schema)

    return state.mapInArrow(run, state.schema)


def _moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every entry at the mean of its parts, rounded down; unused ones stay."""
    sums = state.where("sums is not null").select(F.posexplode("sums").alias("at", "value"))
    # One row per component of the codebooks.
    rows = sums.groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    totals = np.zeros(books.size + books[..., 0].size, np.int64)
    totals[rows["at"].to_numpy()] = rows["value"].to_numpy()
    totals = totals.reshape(*books.shape[:2], -1)
    count = totals[..., -1:]
    return np.where(count > 0, totals[..., :-1] // np.maximum(count, 1), books)


def compress(
    vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = ()
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (position, entry, component) they refer to.

    Returns the id, the ``keep`` columns, ``codes`` (one entry index per part)
    and ``error``, the squared distance to those entries in units of
    1 / ``SCALE``.  Codebooks start as the parts of the smallest ids.

    Left out are vectors that are null, hold a null, non-finite or huge
    component (``LARGEST`` or more), or have another length than most.  A length
    that the parts don't divide is filled up with zeros.  Rows with equal or null
    ids are vectors like others.  Other columns are ignored, whatever their names.
    """
    spark = vectors.sparkSession
    fields = [T.StructField(f"keep{i}", vectors.schema[name].dataType) for i, name in enumerate((id_column, *keep))]
    rows = vectors.select(
        *(F.col(name).alias(field.name) for name, field in zip((id_column, *keep), fields)),
        F.col(vector).cast("array<double>").alias("x"),
    )
    rows = rows.where(F.forall("x", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False))))
    common = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = common.length if common else 0
    filled = F.concat("x", F.array_repeat(F.lit(0.0), -length % PARTS))
    parts = F.transform(filled, lambda x: F.floor(x * SCALE).cast("int"))
    rows = rows.where(F.size("x") == length).select(*(field.name for field in fields), parts.alias("parts"))

    first = rows.orderBy(F.asc_nulls_last("keep0"), "parts").limit(ENTRIES).select("parts").toArrow()["parts"].to_pylist()
    books = np.array(first, np.int64).reshape(len(first), PARTS, -(-length // PARTS)).transpose(1, 0, 2)
    unknown = {"codes": "array<int>", "distances": "array<long>", "sums": "array<long>"}
    state = rows.withColumns({name: F.lit(None).cast(kind) for name, kind in unknown.items()})
    if first:
        folder, moved = run_folder(spark, "vector-codes"), None
        for i in range(ROUNDS):
            state = materialize(_assign(state, books, moved), f"{folder}/round-{i + 1}")
            before, books = books, _moved_books(state, books)
            moved = (books != before).any(axis=2)
            state = state.where("sums is null")
        state = _assign(state, books, moved).where("sums is null")
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, x: total + x)
    named = (F.col(field.name).alias(name) for name, field in zip((id_column, *keep), fields))
    return state.select(*named, "codes", error.alias("error")), books

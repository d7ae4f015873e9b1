"""Arrow-batch helper for operations that must look at texts in Python.

Texts are handed over a few hundred rows at a time, so a worker never holds
more than a slice of a batch as Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_ROWS = 256


@lru_cache(maxsize=1)
def remembered(make: Callable, *arguments):
    """``make(*arguments)``, kept across the tasks of a worker until another operation needs the room."""
    return make(*arguments)


def with_text_results(
    df: DataFrame,
    text: str,
    results: str,
    start: Callable[[], Callable[[list], list]],
    keep: Iterable[str] = (),
    as_arrow: bool = False,
) -> DataFrame:
    """The ``keep`` columns of ``df`` plus ``results``, computed from column ``text``.

    ``results`` is a DDL list of columns.  ``start`` runs once per task and
    returns a function from a list of texts (None for a null), or with
    ``as_arrow`` their Arrow array, to one list or array of values per result
    column.  Only ``keep`` and ``text`` leave the scan.
    """
    keep = list(keep)
    added = T._parse_datatype_string(results)
    schema = T.StructType([df.schema[c] for c in keep] + added.fields)
    arrow = to_arrow_schema(schema)
    # Positions, not names, carry the columns; a text that is kept is sent once.
    place = keep.index(text) if text in keep else len(keep)
    sent = df.select(*keep) if text in keep else df.select(*keep, F.col(text).alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                texts = part.column(place)
                values = compute(texts if as_arrow else texts.to_pylist())
                columns = [part.column(i).cast(arrow.field(i).type) for i in range(len(keep))]
                for value, field in zip(values, list(arrow)[len(keep) :], strict=True):
                    columns.append(value if isinstance(value, pa.Array) else pa.array(value, field.type))
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)
        # Workers live on, and other operations need the room.
        pa.default_memory_pool().release_unused()

    return sent.mapInArrow(run, schema)


def model_bytes(path: str) -> bytes:
    """A tokenizer file's content, read where the job starts and sent to the workers."""
    return Path(path).read_bytes()

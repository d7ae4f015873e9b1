"""Pack tokenized documents into training sequences of a fixed capacity.

Pieces are placed by the sum-of-squares rule, longest first: a piece goes into
the open sequence where, afterwards, the squared counts of open sequences per
remaining gap add up to the least.  That keeps gaps of all sizes available for
the shorter pieces to come.  A new sequence is opened only if no open one has
room.

Only lengths matter for that, so rows of a few bytes are dealt evenly over
groups that are packed side by side.  A group ends with one or two partly filled
sequences among thousands.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm.batches import model_bytes, remembered, with_text_results

CAPACITY = 2048
END_ID = 0  # closes each document
GROUP_BYTES = 16 << 20  # of text that is packed together in one task; its token ids take up to twice that
CACHED = 450_000  # words a worker remembers before it starts anew

# How this kind of vocabulary cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space before a visible character always starts a new cut.
WORD_START = re.compile(r" (?=\S)")
# More white space in a row than the faster encoder's pattern takes.
MOST_SPACE = 100_000
LONG_SPACE = re.compile(rf"\s{{{MOST_SPACE}}}")


def _byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary with its printable stand-ins turned back into bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}


class Words(dict):
    """Word -> little-endian ids of the word with a space before it."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(model)
        parts = json.loads(model)
        self.added = [token["content"] for token in parts["added_tokens"]]
        ranks = _byte_ranks({t: i for t, i in parts["model"]["vocab"].items() if t not in self.added})
        # The same merges several times faster, which suits many short words.
        self.merges = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        ids = self.plain(" " + word)
        if len(self) > CACHED:
            self.clear()
        if len(word) <= 32:
            self[word] = ids
        return ids

    def by_library(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def plain(self, text: str) -> bytes:
        if len(text) >= MOST_SPACE and LONG_SPACE.search(text):
            return self.by_library(text)
        return np.array(self.merges.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return self.by_library(text)
        first, *words = WORD_START.split(text)
        return self.plain(first) + b"".join(map(self.__getitem__, words))


def cut(docs: DataFrame, tokenizer_path: str, id_column: str, text: str, capacity: int, ids: bool) -> DataFrame:
    """Pieces of at most ``capacity`` tokens; all but a long document's first are full."""
    shared = docs.sparkSession.sparkContext.broadcast(model_bytes(tokenizer_path))
    end = np.array([END_ID], "<u4").tobytes()

    def start():
        words = remembered(Words, shared.value)

        def pieces(text: str | None) -> list[dict]:
            tokens = (words.encode(text) if text else b"") + end
            total = len(tokens) // 4
            bounds = [0, *range(total % capacity or capacity, total + 1, capacity)]
            found = []
            for at, to in zip(bounds, bounds[1:]):
                part = tokens[4 * at : 4 * to]
                piece = {"start": at, "length": to - at, "ids_crc32": zlib.crc32(part)}
                found.append(piece | {"ids": np.frombuffer(part, "<i4")} if ids else piece)
            return found

        return lambda texts: [[pieces(text) for text in texts]]

    fields = "start:long,length:long,ids_crc32:long" + ",ids:array<int>" * ids
    cut = with_text_results(docs, text, f"pieces array<struct<{fields}>>", start, [id_column])
    return cut.select(id_column, F.posexplode("pieces").alias("piece", "p")).select(id_column, "piece", "p.*")


def place(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, by the sum-of-squares rule."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    order = np.argsort(-lengths, kind="stable")

    count = np.zeros(capacity + 1, np.int64)  # open sequences per gap
    members: list[list[int]] = [[] for _ in range(capacity + 1)]
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        gap = capacity
        fits = np.flatnonzero(count[size:capacity])  # the gap left by each open sequence that fits
        if len(fits):
            # Growth of the sum of squares: one gap less of the old size, one more of the new.
            growth = np.where(fits > 0, 2 * count[fits] + 1, 0) - (2 * count[fits + size] - 1)
            gap = int(fits[growth.argmin()]) + size
        if gap == capacity:
            at, opened = opened, opened + 1
        else:
            at = members[gap].pop()
            count[gap] -= 1
        sequence[i], offset[i] = at, capacity - gap
        if left := gap - size:
            members[left].append(at)
            count[left] += 1
    return sequence, offset


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    ids: bool = False,
) -> DataFrame:
    """Where each document's pieces lie: ``sequence_id`` and ``offset``, gapless from 0.

    One row per piece with the id, ``piece``, ``start``, ``length`` and
    ``ids_crc32``; with ``ids`` also the token ids themselves.  A null or empty
    text is a piece of one end id.  Repeated rows are packed like others, and
    other columns of ``docs`` are ignored, whatever their names.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = max(1, math.ceil(size / GROUP_BYTES))
    pieces = cut(docs, tokenizer_path, id_column, text, capacity, ids)
    packed = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        lengths = np.concatenate([batch.column("length").to_numpy() for batch in held])
        sequence, offset = place(lengths, capacity)
        sequence += TaskContext.get().partitionId() << 40
        at = 0
        for batch in held:
            to = at + batch.num_rows
            columns = [*batch.columns[:-2], pa.array(sequence[at:to]), pa.array(offset[at:to])]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
            at = to
        held.clear()
        pa.default_memory_pool().release_unused()

    return packed.repartition(groups).mapInArrow(run, packed.schema)

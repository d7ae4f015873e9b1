"""Encode and decode texts as the SentencePiece library does for merge-type vocabularies.

A pre-token starts as single characters.  An agenda holds every adjacent pair
whose union is a piece, ordered by the piece's score and then by position; the
best pair is merged and its new neighbours join the agenda, until none is left.
Characters without a piece become their UTF-8 bytes.

Each pre-token is merged once per worker and remembered.  For every slice of an
Arrow batch the new pre-tokens are also given to the library in one call, and
the job fails if any of its answers differs.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.llm import pieces
from cohortlens.llm.batches import model_bytes, remembered, with_text_results

CACHED = 800_000  # pre-tokens a worker remembers before it starts anew
SHORT = 32  # characters; longer pre-tokens are merged again each time


class Merger:
    """The vocabulary of a model and the merge procedure."""

    def __init__(self, processor) -> None:
        self.order: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        for i in range(processor.get_piece_size()):
            if processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                continue
            piece = processor.id_to_piece(i)
            self.order[piece], self.ids[piece] = -processor.get_score(i), i

    def encode(self, token: str) -> list[int]:
        """Ids of a pre-token given without its first mark."""
        symbols = list(pieces.MARK + token.replace(" ", pieces.MARK))
        end, order = len(symbols), self.order
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        agenda = []
        for i in range(end - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in order:
                agenda.append((order[pair], i, pair))
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if right == end or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue  # one of the two was merged meanwhile
            symbols[left], symbols[right] = pair, ""
            after[left] = follows = after[right]
            if follows < end:
                before[follows] = left
                wider = pair + symbols[follows]
                if wider in order:
                    heappush(agenda, (order[wider], left, wider))
            if before[left] >= 0:
                wider = symbols[before[left]] + pair
                if wider in order:
                    heappush(agenda, (order[wider], before[left], wider))
        ids = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:
                ids.extend(self.byte_ids[b] for b in symbol.encode())
        return ids


class Encoder:
    """Merges pre-tokens once and remembers them across the tasks of a worker."""

    def __init__(self, model: bytes) -> None:
        self.processor = pieces.load(model)
        self.merger = Merger(self.processor)
        self.end = np.int32(self.processor.eos_id()).tobytes()
        self.known: dict[str, bytes] = {}

    def encode(self, split: list[list[str]]) -> list[bytes]:
        """Little-endian ids with an end id for each text, given as its pre-tokens."""
        if len(self.known) > CACHED:
            self.known.clear()
        fresh = self._merge(list(set().union(*split) - self.known.keys()))
        self.known.update(fresh)
        encoded = [b"".join(map(self.known.__getitem__, tokens)) + self.end for tokens in split]
        for token in fresh:
            if len(token) > SHORT:
                del self.known[token]
        return encoded

    def _merge(self, tokens: list[str]) -> dict[str, bytes]:
        """Ids of new pre-tokens, compared with the library's answers."""
        found = {}
        for token, expected in zip(tokens, self.processor.encode(tokens, num_threads=1), strict=True):
            ids = self.merger.encode(token)
            if ids != expected and token:  # the library drops an empty text, which here is a lone mark
                raise ValueError(f"the library encodes {token[:80]!r} differently")
            found[token] = np.array(ids, "<i4").tobytes()
        return found


def encode(docs: DataFrame, model_path: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The id column and ``ids``, the piece ids of each whole text with an end id.

    One row per input row.  A null or empty text has the end id only.  Other
    columns of ``docs`` are ignored, whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model_bytes(model_path))

    def start():
        worker = remembered(Encoder, shared.value)

        def compute(texts: list) -> list:
            encoded = worker.encode([pieces.pre_tokens(t) if t else [] for t in texts])
            offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), np.int32)))]

        return compute

    return with_text_results(docs, text, "ids array<int>", start, [id_column])


def decode(encoded: DataFrame, model_path: str, ids: str = "ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``decoded``, the text that the ids stand for.

    Control ids have no text, and the mark that encoding puts in front is taken
    off.  Null or empty ids give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model_bytes(model_path))

    def start():
        processor = pieces.load(shared.value)

        def surface(i: int) -> bytes:
            if processor.is_byte(i):
                return bytes([int(processor.id_to_piece(i)[3:5], 16)])
            if processor.is_control(i):
                return b""
            return " ⁇ ".encode() if processor.is_unknown(i) else processor.id_to_piece(i).replace(pieces.MARK, " ").encode()

        surfaces = pa.array([surface(i) for i in range(processor.get_piece_size())], pa.binary())

        def compute(rows: pa.ListArray) -> list:
            # The chosen surfaces lie one after the other, so texts are stretches of one buffer.
            chosen = surfaces.take(rows.flatten())
            ends = np.frombuffer(chosen.buffers()[1], np.int32, len(chosen) + 1)
            bounds = ends[np.cumsum([0, *rows.value_lengths().fill_null(0).to_pylist()])].tolist()
            data = chosen.buffers()[2].to_pybytes()
            joined = (data[a:b] for a, b in zip(bounds, bounds[1:]))
            return [[text.removeprefix(b" ").decode("utf-8", "replace") for text in joined]]

        return compute

    return with_text_results(encoded, ids, "decoded string", start, keep, as_arrow=True)

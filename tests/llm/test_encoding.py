"""Token counts, piece ids and packed ids equal those of the tokenizers' own libraries."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from cohortlens.llm import packing, piece_codec, pieces, token_counts

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = [" ", "  ", "\n", "\t", "a", "the", "'s", "é", "1", "<|endoftext|>", "!", " ", "\x1c", "中", "😀", "▁", "<s>", "\x00"]


def mixtures(count: int) -> list[str]:
    pick = random.Random(5)
    return ["".join(pick.choices(PARTS, k=pick.randint(1, 12))) for _ in range(count)]


def test_counts_equal_the_library(odd, odd_texts):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = token_counts.count_tokens(odd, PIECES, limit=100).collect()
    key = lambda row: str(row)
    want = [(i, len((t or "").encode()), n := len(library.encode(t or "")), n > 100) for i, t in odd_texts]
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_piece_ids_and_round_trip(odd, odd_texts):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    encoded = piece_codec.encode(odd, PIECES)
    got = piece_codec.decode(encoded, PIECES, keep=("doc_id", "ids")).collect()
    want = [(i, library.encode(t or "", add_eos=True)) for i, t in odd_texts]
    assert sorted(str((r.doc_id, r.ids, r.decoded)) for r in got) == sorted(
        str((i, ids, library.decode(ids))) for i, ids in want
    )


def test_agenda_equals_library_on_mixtures():
    with open(PIECES, "rb") as file:
        encoder = piece_codec.Encoder(file.read())
    texts = mixtures(3000)
    for text, ids in zip(texts, encoder.encode([pieces.pre_tokens(t) for t in texts]), strict=True):
        assert np.frombuffer(ids, "<i4").tolist() == encoder.processor.encode(text, add_eos=True), repr(text)


def test_byte_words_equal_library_on_mixtures():
    with open(BYTES, "rb") as file:
        words = packing.Words(file.read())
    for text in mixtures(3000):
        expected = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == expected, repr(text)


def test_packing_loses_no_token(odd, odd_texts):
    library = Tokenizer.from_file(BYTES)
    rows = packing.pack(odd, BYTES, ids=True).collect()
    whole = {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in odd_texts}
    filled: dict[int, list] = {}
    for r in rows:
        assert r.ids == whole[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(len(whole[i]) for i, _ in odd_texts)
    assert all(r.length == 2048 for r in rows if r.piece > 0)
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048


def test_sum_of_squares_fills_sequences():
    lengths = np.random.default_rng(1).integers(1, 2048, 5000)
    sequence, _ = packing.place(lengths)
    assert sequence.max() + 1 <= 1.02 * lengths.sum() / 2048


def test_empty_table(odd):
    none = odd.limit(0)
    assert token_counts.count_tokens(none, PIECES).count() == 0
    assert piece_codec.encode(none, PIECES).count() == 0
    assert packing.pack(none, BYTES).count() == 0


def test_long_runs_of_white_space():
    with open(BYTES, "rb") as file:
        words = packing.Words(file.read())
    for text in (" " * 2_000_000, "a b" + "\n" * 2_000_000 + "c", "\t" * 2_000_000 + " end"):
        want = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == want


def plain_place(lengths: list[int], capacity: int) -> dict[int, int]:
    """Sequence of each piece by the sum-of-squares rule, looking at every open sequence."""
    left, place = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        costs = []
        for at, gap in enumerate(left):
            if gap >= lengths[i]:
                after = Counter(gap - lengths[i] if other == at else g for other, g in enumerate(left))
                costs.append((sum(n * n for g, n in after.items() if g), gap, at))
        if costs:
            # Equal sums go to the smallest gap.
            place[i] = min(cost[:2] for cost in costs)[1]
            left[next(at for _, gap, at in costs if gap == place[i])] -= lengths[i]
        else:
            place[i] = capacity
            left.append(capacity - lengths[i])
    return place


def test_places_follow_the_sum_of_squares():
    pick = np.random.default_rng(6)
    for _ in range(30):
        lengths = pick.integers(1, 41, 60)
        _, offset = packing.place(lengths, 40)
        assert {i: 40 - at for i, at in enumerate(offset.tolist())} == plain_place(lengths.tolist(), 40)

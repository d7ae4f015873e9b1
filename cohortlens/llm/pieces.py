"""Pre-tokens of SentencePiece BPE models whose pieces never cross a word start.

Such a model turns every space into the mark U+2581 and puts one more in front
of the text.  No piece holds a mark after another character, so merges never
cross the start of a run of marks, and a text can be encoded one pre-token (a
run of marks and the characters up to the next run) at a time.
"""

from __future__ import annotations

import re

import sentencepiece

MARK = "▁"
_PRE_TOKEN = re.compile(" +[^ ]*")


def load(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The library's processor, after checking that pre-tokens are independent."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = processor.get_piece_size()
    if any(MARK in processor.id_to_piece(i).lstrip(MARK) for i in range(size)):
        raise ValueError("the model has pieces that cross a word start")
    if processor.encode(" a  b ", out_type=str)[0].strip(MARK) not in ("", "a") or processor.decode(
        processor.encode(" a  b ")
    ) != " a  b ":
        raise ValueError("the model changes white space before it encodes")
    return processor


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of a non-empty text, each without its first mark."""
    if MARK in text:
        text = text.replace(MARK, " ")
    if "  " not in text and text[0] != " ":
        return text.split(" ")
    return [token[1:] for token in _PRE_TOKEN.findall(" " + text)]

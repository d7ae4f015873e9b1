"""Small tables made up for the tests, with every kind of odd row."""

from __future__ import annotations

import random

import pytest

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "kept string, id string, n_tokens string, cuts string, both string, component_id string, bucket string"
)


def sentence(seed: int, words: int) -> str:
    """Made-up words that no other seed repeats in the same order."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 9))) for _ in range(words))


def table(spark, texts: list[tuple[int | None, str | None]]):
    """A documents table that also has columns named like results."""
    rows = [(i, text, None, "host", None, *["x"] * 7) for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    long = sentence(1, 40_000)
    return [
        (1, sentence(2, 60)),
        (2, None),
        (3, ""),
        (4, " \n\t "),
        (5, "one two"),
        (6, long),
        (7, "x" * 200_000),
        (8, "Ça coûte 5 €, 中文 😀 ▁ <s> <|endoftext|>  two  spaces \x00 end "),
        (9, sentence(2, 60)),
        (9, sentence(2, 60)),
        (None, sentence(3, 60)),
        (10, "same words again and again here. " * 30),
    ]


@pytest.fixture(scope="session")
def odd(spark, odd_texts):
    return table(spark, odd_texts)

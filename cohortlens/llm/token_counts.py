"""Exact token counts of whole texts without moving a pre-token between machines.

Two tiers of pre-token lengths answer almost every lookup where the text lies:

1. a compact table of the most frequent pre-tokens of all documents and their
   lengths, sent once to every worker.  A mergeable sketch finds them, so the
   shuffle carries one sketch per task and no pre-tokens;
2. a bounded cache in each worker for the rest, filled by the tokenizer.

The tiers only save work: every length comes from the tokenizer, so counts do
not depend on what either holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import pieces
from cohortlens.llm.batches import model_bytes, with_text_results

FREQUENT = 8192  # entries of the shared table
TRACKED = 65536  # candidates each sketch follows
MERGED = 64  # sketches that meet in one task, about 0.7 MB each
SHORT = 32  # characters; longer pre-tokens are never worth sharing
CACHED = 400_000  # entries a worker keeps before it starts anew


class PieceLengths(dict):
    """Pre-token -> number of pieces; asks the tokenizer for what it does not hold."""

    def __init__(self, frequent: dict[str, int], processor) -> None:
        # A lone mark is a piece of its own; the library drops an empty text.
        super().__init__(frequent, **{"": 1})
        self._frequent, self._encode = frequent, processor.encode

    def __missing__(self, token: str) -> int:
        length = len(self._encode(token))
        if len(self) > CACHED:
            self.clear()
            self.update(self._frequent, **{"": 1})
        if len(token) <= SHORT:
            self[token] = length
        return length


def frequent_pre_tokens(docs: DataFrame, text: str = "text") -> list[str]:
    """The most frequent short pre-tokens of all texts, by a mergeable sketch.

    Sketches are merged in levels, so no task gets more of them when there are
    more tasks.  At most ``FREQUENT`` strings of ``SHORT`` characters reach the
    driver.
    """
    words = docs.select(F.explode(F.split(F.col(text), " ")).alias("word"), F.floor(F.spark_partition_id() / MERGED).alias("part"))
    words = words.where(F.length("word").between(1, SHORT))
    sketches = words.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(word, {TRACKED})").alias("sketch"))
    merged = F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch")
    sketches = sketches.groupBy(F.floor(F.col("part") / MERGED).alias("part")).agg(merged)
    # By a constant, so that no texts give no row.
    whole = sketches.groupBy(F.lit("all")).agg(merged).select(F.expr(f"approx_top_k_estimate(sketch, {FREQUENT})").alias("top"))
    return [entry.item for row in whole.collect() for entry in row.top]


def count_tokens(
    docs: DataFrame, model_path: str, id_column: str = "doc_id", text: str = "text", limit: int = 4096
) -> DataFrame:
    """Tokens per document: the id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    One row per input row, repeated rows included.  A null or empty text has no
    bytes and no tokens; a null id is passed on.  Other columns of ``docs`` are
    ignored, whatever their names.  Begin and end ids are not counted.
    """
    model = model_bytes(model_path)
    processor = pieces.load(model)
    frequent = {word: len(processor.encode(word)) for word in frequent_pre_tokens(docs, text)}
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent))

    def start():
        model, frequent = shared.value
        length = PieceLengths(frequent, pieces.load(model)).__getitem__

        def compute(texts: list) -> list:
            tokens = [sum(map(length, pieces.pre_tokens(t))) if t else 0 for t in texts]
            return [[len(t.encode()) if t else 0 for t in texts], tokens]

        return compute

    counted = with_text_results(docs, text, "n_bytes long, n_tokens long", start, [id_column])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

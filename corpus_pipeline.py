"""From raw documents to packed training sequences.

Each stage takes (session, documents, folder of tables) and returns a table.
``run`` writes every stage's result as Parquet and hands the reread table on,
so a later stage never repeats an earlier one's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import host_rules, near_duplicates, packing, quality_grades, queries, repeated_passages
from cohortlens.workspace import materialize, run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules and come from a host that does."""
    return host_rules.keep_good(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that likely deserve the best grade."""
    model = quality_grades.fit(docs, queries.ratings(spark, base))
    return quality_grades.select(docs, model, queries.BEST_GRADE, queries.LEAST_CHANCE)


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.keep_one(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the passages that earlier ones hold."""
    return repeated_passages.cut_repeats(docs)


def token_packing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    return packing.pack(docs, queries.tokenizer("byte_bpe_50k.json"), ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicate_groups),
    ("repeated passages", repeated_text),
    ("packing", token_packing),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table under ``base``."""
    folder = run_folder(spark, "corpus")
    docs = queries.read(spark, base, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), f"{folder}/{name.replace(' ', '-')}")
    return docs

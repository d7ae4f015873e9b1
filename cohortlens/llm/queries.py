"""Jobs over a folder of tables: each reads its table whole and returns the full result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    host_rules,
    near_duplicates,
    packing,
    page_text,
    personal_data,
    piece_codec,
    quality_grades,
    repeated_passages,
    token_counts,
    url_rules,
    vector_codes,
    vector_graph,
)
from cohortlens.sources.tables import table_path

BEST_GRADE = 2  # of 0, 1 and 2
LEAST_CHANCE = 0.5  # of the best grade, for a document to be kept


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, and which exceed a 4096-token context."""
    return token_counts.count_tokens(read(spark, base, "documents"), tokenizer("piece_bpe_32k.model"))


def document_piece_codes(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    model = tokenizer("piece_bpe_32k.model")
    encoded = piece_codec.encode(read(spark, base, "documents"), model)
    digests = encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        "ids",
    )
    decoded = piece_codec.decode(digests, model, keep=("doc_id", "n_tokens", "ids_sha256"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Measures of every document and whether its own text and its host pass the quality rules."""
    return host_rules.judge(read(spark, base, "documents"))


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which pages the URL rules let into the corpus."""
    return url_rules.judge(read(spark, base, "pages"))


def page_main_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.extract(read(spark, base, "pages"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack(read(spark, base, "documents"), tokenizer("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document and which one of each group stays."""
    return near_duplicates.group(read(spark, base, "documents"))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document once passages of earlier ones are taken out."""
    return repeated_passages.remove_repeats(read(spark, base, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        (F.size("cuts") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def ratings(spark: SparkSession, base: str) -> DataFrame:
    """Graded ratings from labels: one point for good quality and one for not being toxic."""
    return read(spark, base, "labels").select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def document_quality_grades(spark: SparkSession, base: str) -> DataFrame:
    """Expected grade of every document and whether it likely deserves the best one."""
    docs = read(spark, base, "documents")
    model = quality_grades.fit(docs, ratings(spark, base))
    graded = quality_grades.grade(docs, model, wanted=BEST_GRADE)
    return graded.withColumn("kept", F.col("tail_probability") >= LEAST_CHANCE)


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = read(spark, base, "embeddings")
    return vector_graph.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def compressed_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The code of every vector, what it loses, and what all vectors with its label lose together."""
    coded, books = vector_codes.compress(read(spark, base, "embeddings"), keep=("label",))
    digits = F.transform("codes", lambda code: F.lower(F.lpad(F.hex(code), 2, "0")))
    coded = coded.select("vec_id", "label", F.array_join(digits, "").alias("code"), "error").checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Counts of personal data in its usual form, its digest, and all spans that hold personal data."""

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = personal_data.find(read(spark, base, "documents"))
    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("pattern_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))

"""The corpus pipeline on odd rows: columns, decisions and the final packing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_pass_documents_on(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    odd = docs.limit(3).withColumn("text", F.lit(None).cast("string")).union(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long")))
    docs, counts = docs.union(odd), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, small).checkpoint()
        assert result.schema.names == docs.schema.names, name
        counts.append(result.count())
        docs = result
    assert sorted(counts, reverse=True) == counts and counts[-1] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert packed.where("piece = 0").count() == counts[-1]


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda stage: stage[0])
def test_empty_table(spark, small, stage):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    assert stage[1](spark, docs, small).count() == 0

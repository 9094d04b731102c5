"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    return docs.withColumn("score", F.col("doc_id") + 0.5)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_only_remove(spark, sf0001, docs, name):
    """Each stage keeps all columns as they are; only line dedup changes texts. Nothing comes of nothing."""
    stage = dict(corpus_pipeline.STAGES)[name]
    kept = stage(spark, docs, sf0001)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    rows, before = kept.collect(), {r.doc_id: r for r in docs.collect()}
    assert 0 < len(rows) <= len(before)
    same = [c for c in docs.columns if c != "text" or name != "line dedup"]
    assert all(row[c] == before[row.doc_id][c] for row in rows for c in same)
    assert stage(spark, docs.limit(0), sf0001).count() == 0


def test_last_stage_adds_tokens(spark, sf0001, docs):
    tokens = corpus_pipeline.encode(spark, docs, sf0001)
    assert tokens.columns == [*docs.columns, "tokens"] and tokens.count() == docs.count()

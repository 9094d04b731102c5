"""From raw documents to training tokens, in five stages.

Low-quality documents go, then later copies of long line runs, then all but one
of each group of near duplicates, then documents that repeat benchmark
passages; what is left is encoded. Each stage reads what the one before it
wrote, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import decontamination, line_dedup, quality_classifier, queries, sentencepiece_codec, simhash
from salescope.session import work_dir
from salescope.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = quality_classifier.fit_quality_model(queries.outside_fold(
        docs, quality_classifier.FOLDS, quality_classifier.HELD_OUT_FOLD), labels)
    scored = quality_classifier.quality_scores(docs.withColumnRenamed("score", "_score"), model)
    return scored.where(F.col("score") >= quality_classifier.GOOD_FROM).select(
        *[F.col("_score").alias(c) if c == "score" else c for c in docs.columns])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of long line runs; those that were nothing else go."""
    cleaned = line_dedup.drop_repeated_lines(docs, count="_removed_lines")
    emptied = (F.col("_removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark passages."""
    return decontamination.decontaminate(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their SentencePiece ids in ``tokens``."""
    return sentencepiece_codec.encode_texts(docs, queries.token_model())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_passages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokenization", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is stored under the shared work folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = work_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

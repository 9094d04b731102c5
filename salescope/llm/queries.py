"""Corpus jobs over a data folder: each reads its tables, applies one operator and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import (
    decontamination,
    html_extraction,
    language_id,
    line_dedup,
    quality_classifier,
    quality_rules,
    sentencepiece_codec,
    simhash,
    substring_dedup,
    toxicity,
)
from salescope.llm.sampling import fold
from salescope.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def outside_fold(docs: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Documents that models may learn from."""
    return docs.where(fold(F.col("doc_id"), folds) != held_out)


def token_model() -> sentencepiece_codec.PieceModel:
    """The SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return sentencepiece_codec.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document repeats benchmark passages."""
    report = decontamination.contamination_report(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return report.select("doc_id", "n_words", "n_hit", "n_items",
                         F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality_rules.quality_verdicts(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from labels outside the held-out fold."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    part = fold(F.col("doc_id"), quality_classifier.FOLDS)
    model = quality_classifier.fit_quality_model(
        outside_fold(docs, quality_classifier.FOLDS, quality_classifier.HELD_OUT_FOLD), _table(spark, data_dir, "labels"))
    return quality_classifier.quality_scores(docs, model).select(
        "doc_id", F.coalesce(part == quality_classifier.HELD_OUT_FOLD, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= quality_classifier.GOOD_FROM).cast("int").alias("predicted"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from documents outside the held-out fold."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    part = fold(F.col("doc_id"), language_id.FOLDS)
    model = language_id.fit_language_model(outside_fold(docs, language_id.FOLDS, language_id.HELD_OUT_FOLD))
    return language_id.predict_languages(docs.drop("lang"), model).select(
        "doc_id", F.coalesce(part == language_id.HELD_OUT_FOLD, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in each document, learned from labels outside the held-out fold."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    part = fold(F.col("doc_id"), toxicity.FOLDS)
    model = toxicity.fit_severity_model(
        outside_fold(docs, toxicity.FOLDS, toxicity.HELD_OUT_FOLD), _table(spark, data_dir, "labels"))
    return toxicity.severity_scores(docs, model).select(
        "doc_id", F.coalesce(part == toxicity.HELD_OUT_FOLD, F.lit(False)).alias("held_out"), "severity", "toxic_score",
        (F.col("toxic_score") >= 0.5).alias("toxic_pred"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and the hash of the text that they decode to."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = token_model()
    coded = sentencepiece_codec.encode_texts(docs, model)
    return coded.select(
        "doc_id", F.coalesce(F.size("tokens"), F.lit(0)).alias("n_tokens"), "tokens",
        F.sha2(sentencepiece_codec.decoded(F.col("tokens"), coded, model), 256).alias("decoded_sha256"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without later copies of long line runs, and how many lines went."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, count="n_removed_lines")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_extraction.extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur more than once.

    In ``text``, characters that lost some of their bytes are replaced by U+FFFD.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_bytes(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))

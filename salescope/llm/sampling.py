"""Bounded training samples and the split into learning and held-out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def bounded_sample(df: DataFrame, max_rows: int, key: str = "doc_id") -> DataFrame:
    """About ``max_rows`` rows at most, picked by a hash of ``key``, the same on every run."""
    rows = df.select(key).count()
    if rows <= max_rows:
        return df
    buckets = 1 << 40
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(buckets)) < int(buckets * max_rows / rows))

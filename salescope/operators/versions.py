"""Deduplication and version merging for extracts that repeat rows or keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def clustered(df: DataFrame, key: str, tasks: int | None = None) -> DataFrame:
    """Rows of a key in one partition, of ``tasks`` partitions; if not given, Spark merges small ones as it sees fit."""
    return df.repartition(tasks, key) if tasks else df.repartition(key)


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables where rows sharing the key are identical copies.

    Planned as a hash aggregate with a map-side partial step, so copies are
    dropped before the shuffle.
    """
    return df.dropDuplicates(list(keys))


def without_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key of a table that is clustered by one of ``keys``, where rows sharing the keys are identical copies.

    The rows are sorted once and pass one by one, whatever their columns hold;
    grouping them would sort and merge texts and amounts column by column.
    """
    w = Window.partitionBy(*keys).orderBy(keys[-1])
    return df.withColumn("_copy", F.lead(F.lit(True)).over(w)).where(F.col("_copy").isNull()).drop("_copy")


def latest_version(df: DataFrame, key: str, version: str, versions_col: str | None = "versions",
                   tasks: int | None = None) -> DataFrame:
    """Keep, per ``key``, the row with the highest ``version``; count distinct versions.

    Rows sharing (key, version) must be identical. The plan is one shuffle on
    ``key`` and one sort by version, after which the last row of a key is its
    latest version and its rank the number of versions. Columns that a report
    does not read are dropped down to the Parquet scan. Keys are order ids,
    which are never hot.
    """
    w = Window.partitionBy(key).orderBy(version)
    ranked = clustered(df, key, tasks).withColumn("_later", F.lead(F.lit(True)).over(w))
    if versions_col:
        ranked = ranked.withColumn(versions_col, F.dense_rank().over(w))
    return ranked.where(F.col("_later").isNull()).drop("_later")

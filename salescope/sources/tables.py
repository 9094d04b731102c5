"""Table access: one Parquet file or folder per table, read with its declared schema."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession

from salescope.sources.schemas import SCHEMAS


# Order or purchase headers that a task merges, sorts and joins with their lines.
HEADERS_PER_TASK = 1 << 16


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    Declaring the schema avoids a footer-inference pass over every file and
    makes column pruning and filter pushdown reach the Parquet scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazily loaded bundle of the raw tables of one data folder.

    Attribute access (``t.order_header``) returns the DataFrame; nothing is
    read until an action runs. DataFrames may also be supplied directly, which
    is how tests feed hand-made rows.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self.data_dir is None:
                raise KeyError(f"table {name!r} was neither supplied nor has a data folder")
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def is_small(self, *names: str) -> bool:
        """Whether each named table has at most ``BROADCAST_MAX_ROWS`` rows (checked once per table)."""
        from salescope.operators.lookup import fits_broadcast

        cache = self.__dict__.setdefault("_small", {})
        for name in names:
            if name not in cache:
                cache[name] = fits_broadcast(getattr(self, name))
            if not cache[name]:
                return False
        return True

    def tasks(self, headers: str) -> int | None:
        """Tasks that keep each one's share of a header table as it grows; None where the cores are enough.

        Left alone, Spark merges shuffled partitions by their compressed bytes,
        which for narrow rows puts millions of them in one task. Rows of
        Parquet files are counted from their footers.
        """
        tasks = math.ceil(getattr(self, headers).count() / HEADERS_PER_TASK)
        return tasks if tasks > self.spark.sparkContext.defaultParallelism else None

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables replaced, e.g. by already curated versions."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.data_dir, **merged)


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)

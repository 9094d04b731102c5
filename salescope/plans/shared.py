"""Curated tables that reports share: cleaned once, and read until their input files change.

A table is stored under a fingerprint of the files it was built from, so a new,
changed or missing file leads to another place and the table is built again.
Every build writes to a folder of its own, which counts only once it is
complete; so a stop leaves nothing behind that a report would read, and reports
that start at the same time don't disturb each other.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.plans.curated import Curated
from salescope.session import work_dir
from salescope.sources.tables import load_tables, table_path

# Part of every fingerprint; raise it when the tables are cleaned by other rules.
CLEANING = 1


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A text that changes with the name, size or time of any file under ``paths``; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    # Sums don't depend on the order in which files are listed.
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.select(one.alias("one")).agg(F.count("*"), F.sum("one")).first()
    return f"{count}_{total or 0}".replace("-", "m")


def stored(spark: SparkSession, name: str, paths: Sequence[str], build: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``build`` gives for the files under ``paths``, built only if it isn't stored yet."""
    folder = work_dir(spark, "shared", f"{name}-{CLEANING}-{fingerprint(spark, paths)}")
    try:
        marks = spark.read.format("binaryFile").load(f"{folder}/*/complete/*.parquet").select("path").limit(1).collect()
    except AnalysisException:
        # Nothing is stored there yet.
        marks = []
    if marks:
        return spark.read.parquet(marks[0]["path"].rsplit("/", 2)[0] + "/rows")
    own = f"{folder}/{uuid.uuid4().hex}"
    build().write.parquet(f"{own}/rows")
    spark.range(1).coalesce(1).write.parquet(f"{own}/complete")
    return spark.read.parquet(f"{own}/rows")


class SharedCurated(Curated):
    """The curated tables of a data folder, the large ones stored for all reports that follow."""

    def _stored(self, name: str, sources: Sequence[str], build: Callable[[], DataFrame]) -> DataFrame:
        return stored(self.spark, name, [table_path(self.t.data_dir, source) for source in sources], build)

    @cached_property
    def orders(self) -> DataFrame:
        return self._stored("orders", ["order_header"], lambda: Curated(self.t).orders)

    @cached_property
    def lines_judged(self) -> DataFrame:
        return self._stored("lines", ["order_detail", "order_header", "product"], lambda: Curated(self.t).lines_judged)

    @cached_property
    def reasons(self) -> DataFrame:
        return self._stored("reasons", ["order_reason", "order_header", "sales_reason"], lambda: Curated(self.t).reasons)

    @cached_property
    def purchases(self) -> DataFrame:
        return self._stored("purchases", ["purchase_header"], lambda: Curated(self.t).purchases)

    @cached_property
    def purchase_lines(self) -> DataFrame:
        return self._stored("purchase_lines", ["purchase_detail", "purchase_header", "product"], lambda: Curated(self.t).purchase_lines)


def shared_curated(spark: SparkSession, data_dir: str) -> SharedCurated:
    return SharedCurated(load_tables(spark, data_dir))

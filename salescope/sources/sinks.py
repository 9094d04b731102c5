"""Publishing reports as tables for dashboards and downstream jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def publish(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
            mode: str = "overwrite") -> str:
    """Write a report to ``path`` and return the path.

    The write is distributed: every task writes its own part files, nothing
    passes through the Spark driver. Overwriting replaces the whole output in
    one job, so rerunning after a failure leaves one complete copy. CSV output
    gets a header row; nested columns (arrays, structs) need Parquet or JSON.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path

"""Streams that deliver order files to a store of totals, so that reports on orders follow them.

A store keeps the raw rows and, for every range of order ids, the totals of its
current orders. A delivery builds only the ranges of its orders anew, so a
revision takes back what the older version gave, wherever that was counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salescope.plans.store import CuratedStore
from salescope.sources.schemas import ORDER_HEADER
from salescope.streaming.upsert import _run, stream_folder

# After so many micro-batches, the raw rows of all of them are merged.
MERGE_EVERY = 100


def start_deliveries(spark: SparkSession, source: str, store: CuratedStore, checkpoint: str, table: str | None = None,
                     max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the stream that delivers order files to ``store``.

    A micro-batch that Spark replays after a stop replaces its own rows; once
    these are merged with others, its rows are repeats, which count once.
    """
    rows = stream_folder(spark, source, ORDER_HEADER, table, max_files)

    def deliver(batch: DataFrame, number: int) -> None:
        store.add(f"batch {number}", {"order_header": batch})
        if number % MERGE_EVERY == MERGE_EVERY - 1:
            store.compact()

    return _run(rows.writeStream.foreachBatch(deliver), checkpoint, available_now)

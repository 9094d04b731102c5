"""Streams over order files split and shuffled, stopped and restarted, against the batch tables."""

import os
from decimal import Decimal
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from salescope import jobs
from salescope.streaming import deliveries, segments
from tests.compare import assert_same_rows


def same_table(got, expected):
    assert got.columns == expected.columns
    assert_same_rows(got.collect(), expected.collect(), got.columns)


@pytest.fixture()
def scratch():
    path = tempfile.mkdtemp(prefix="stream-test-")
    yield path
    shutil.rmtree(path, ignore_errors=True)


def split_files(spark, src_table, out_dir, parts, prefix):
    """Write the rows of one table as ``parts`` files of random rows, in no particular order."""
    staging = os.path.join(out_dir, "_staging")
    spark.read.parquet(src_table).repartition(parts, F.rand(11)).write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    return [os.path.join(staging, f) for f in files]


def deliver(files, inbox, prefix):
    os.makedirs(inbox, exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(inbox, f"{prefix}-{os.path.basename(f)}"))


def test_customer_segments_follow_revisions_and_restarts(spark, sf0001, scratch):
    files = split_files(spark, os.path.join(sf0001, "order_header.parquet"), scratch, 3, "order_header")
    inbox = os.path.join(scratch, "inbox")
    store = segments.segment_store(spark, "segments_test", os.path.join(scratch, "store"))
    for part in (files[2:], files[:2]):
        deliver(part, inbox, "order_header")
        deliveries.start_deliveries(spark, inbox, store, os.path.join(scratch, "ckpt"), table="order_header", max_files=2)
    same_table(segments.current_segments(store), jobs.rfm_segments(spark, sf0001))


def test_revision_moves_an_order_to_another_customer(spark, sf0001, scratch):
    header = spark.read.parquet(os.path.join(sf0001, "order_header.parquet")).limit(1)
    old = header.first().asDict() | {"revision_number": 1, "customer_id": 1}
    store = segments.segment_store(spark, "segments_moved", os.path.join(scratch, "store"))

    def deliver_version(name, **changes):
        store.add(name, {"order_header": spark.createDataFrame([old | changes], header.schema)})
        return [(r.customer_id, r.revenue) for r in segments.customer_metrics(store.table("customer_totals"), "2014-06-30").collect()]
    assert deliver_version("first", subtotal=Decimal(10)) == [(1, 10)]
    assert deliver_version("second", revision_number=3, customer_id=2, subtotal=Decimal(4)) == [(2, 4)]
    assert deliver_version("late", revision_number=2, customer_id=3) == [(2, 4)]

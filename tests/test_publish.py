"""Publishing reports: exact round trips through Parquet and CSV, and the command-line runner."""

import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq

from salescope import jobs
from salescope.__main__ import main, report_names
from salescope.sources.sinks import publish


def test_parquet_round_trip_keeps_rows_types_and_nulls(spark):
    rows = [(2012, "Bikes", Decimal("10.5000"), None), (2013, None, Decimal("0.0000"), "-"),
            (2013, "Bikes", None, "a\tb")]
    df = spark.createDataFrame(rows, "year int, name string, revenue decimal(19,4), label string")
    out = publish(df, os.path.join(tempfile.mkdtemp(prefix="publish-"), "report"))
    back = spark.read.parquet(out)
    assert back.schema == df.schema
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_overwrite_replaces_the_earlier_output(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="publish-"), "report")
    publish(spark.range(10), out)
    publish(spark.range(3), out)
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == [0, 1, 2]


def test_partitioned_csv_has_header_and_all_rows(spark):
    df = spark.createDataFrame([(2012, "a", 1), (2012, "b", 2), (2013, "c", 3)], "year int, k string, v int")
    out = publish(df, os.path.join(tempfile.mkdtemp(prefix="publish-"), "report"), fmt="csv", partition_by=["year"])
    assert sorted(n for n in os.listdir(out) if n.startswith("year=")) == ["year=2012", "year=2013"]
    back = spark.read.option("header", "true").schema("k string, v int, year int").csv(out)
    assert sorted((r.year, r.k, r.v) for r in back.collect()) == [(2012, "a", 1), (2012, "b", 2), (2013, "c", 3)]


def test_runner_publishes_named_reports(spark, sf0001):
    assert {"revenue_growth", "rfm_segments", "order_current"} <= set(report_names())
    out_dir = tempfile.mkdtemp(prefix="publish-")
    try:
        main([sf0001, out_dir, "revenue_growth", "sales_reason_counts"])
    finally:
        spark.conf.unset(jobs.SHARE_TABLES)  # the runner sets it in the session that all tests use
    assert sorted(n for n in os.listdir(out_dir) if not n.startswith(".")) == ["revenue_growth", "sales_reason_counts"]
    years = pq.read_table(os.path.join(out_dir, "revenue_growth")).column("year").to_pylist()
    assert sorted(years) == [2011, 2012, 2013, 2014]

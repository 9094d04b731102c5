"""Customer scores and segments kept up to date as order rows stream in.

Each micro-batch is a delivery to a store that keeps what each customer spent
and ordered. Scores compare customers with each other and are found from these
totals, without the orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.segments import CODE_ORDERS, rfm_scores, segment_by_rules
from salescope.plans import store as curated_store
from salescope.plans.curated import Curated
from salescope.plans.rfm import DEFAULT_AS_OF, SEGMENT_COLS
from salescope.plans.store import CuratedStore
from salescope.session import materialize, work_dir
from salescope.streaming.deliveries import start_deliveries
from salescope.streaming.upsert import source_tag


def customer_totals(c: Curated) -> DataFrame:
    """Per range of order ids and customer: spend, orders and time of the latest one; ``order_id`` is one of the range.

    Order numbers belong to one order each, so counting orders that have one counts distinct numbers.
    """
    return c.orders.groupBy(F.shiftright("order_id", curated_store.RANGE_BITS).alias("_range"), "customer_id").agg(
        F.min("order_id").alias("order_id"), F.sum("subtotal").alias("revenue"), F.count("order_number").alias("order_count"),
        F.max("order_date").alias("last_order")).drop("_range")


def segment_store(spark: SparkSession, database: str, location: str) -> CuratedStore:
    """A store that keeps customer totals only."""
    return CuratedStore(spark, database, location, {"customer_totals": customer_totals}, {}, {})


def customer_metrics(totals: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Spend, number of orders and days since the last one of each customer, from totals by range."""
    return totals.groupBy("customer_id").agg(
        F.sum("revenue").cast("decimal(29,4)").alias("revenue"), F.sum("order_count").alias("order_count"),
        F.datediff(F.lit(str(as_of)).cast("date"), F.to_date(F.max("last_order"))).alias("gap_days"))


def current_segments(store: CuratedStore, as_of: str | dt.date = DEFAULT_AS_OF, code_order: str = "MFR") -> DataFrame:
    """Scores and segment of every customer as the stored totals stand."""
    scored = rfm_scores(materialize(customer_metrics(store.table("customer_totals"), as_of)))
    return segment_by_rules(scored, CODE_ORDERS[code_order]).where("segment IS NOT NULL").select(*SEGMENT_COLS)


def rfm_segments_stream(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stream the order files of ``data_dir`` into its store of customer totals; returns the segments."""
    tag = source_tag(data_dir)
    store = segment_store(spark, f"segments_{tag}", work_dir(spark, "segments", tag, "tables"))
    start_deliveries(spark, data_dir, store, work_dir(spark, "segments", tag, "checkpoint"), table="order_header")
    return current_segments(store, as_of)

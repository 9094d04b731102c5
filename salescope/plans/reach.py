"""Distinct customers of any period from stored daily summaries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.plans.curated import Curated
from salescope.session import work_dir

# A sketch keeps up to 2 ** LOG_ENTRIES hashes: exact below that, with a standard error under one percent above.
LOG_ENTRIES = 14
PERIODS = ("month", "quarter", "year")


def daily_reach(orders: DataFrame) -> DataFrame:
    """``day, territory_id, orders, customers``: one summary per day and territory, with a mergeable sketch of its customers."""
    return orders.groupBy(F.to_date("order_date").alias("day"), "territory_id").agg(
        F.count("*").alias("orders"), F.theta_sketch_agg("customer_id", LOG_ENTRIES).alias("customers"))


def reach_rollup(summaries: DataFrame) -> DataFrame:
    """Orders and distinct customers per month, quarter and year, by territory and over all, from daily summaries alone."""
    wide = summaries.withColumn("period", F.explode(F.array(*map(F.lit, PERIODS)))).withColumn(
        "all_territories", F.explode(F.array(F.lit(False), F.lit(True))))
    start = F.when(F.col("period") == "month", F.trunc("day", "month")).when(
        F.col("period") == "quarter", F.trunc("day", "quarter")).otherwise(F.trunc("day", "year"))
    territory = F.when(~F.col("all_territories"), F.col("territory_id"))
    return wide.groupBy("period", start.alias("period_start"), territory.alias("territory_id"), "all_territories").agg(
        F.sum("orders").alias("orders"), F.theta_sketch_estimate(F.theta_union_agg("customers", LOG_ENTRIES)).alias("customers_estimate"))


def customer_reach_rollup(c: Curated) -> DataFrame:
    """Store the daily summaries of current orders in a new folder and roll them up from there."""
    path = work_dir(c.spark, "reach", uuid.uuid4().hex)
    daily_reach(c.orders).withColumn("year", F.year("day")).write.partitionBy("year").parquet(path)
    return reach_rollup(c.spark.read.parquet(path))

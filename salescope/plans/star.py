"""Sales as a star schema: one fact row per clean order line and a dimension for each of its keys."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.lookup import bounded
from salescope.plans.curated import Curated
from salescope.session import work_dir

UNKNOWN_TERRITORY = -1
# Each dimension has one row per value of its key.
KEYS = {"date": "order_day", "product": "product_id", "territory": "territory_id", "customer": "customer_id"}


def sales_facts(c: Curated) -> DataFrame:
    """One row per clean line with its current order's day, customer and territory (-1 where that is unknown)."""
    known = c.t.territory.select("territory_id").where("territory_id IS NOT NULL").distinct().withColumn("_known", F.lit(True))
    orders = c.orders.select("order_id", F.to_date("order_date").alias("order_day"), "customer_id", "territory_id", "online_order").join(
        bounded(known, c.t.is_small("territory")), "territory_id", "left")
    territory = F.when(F.col("_known"), F.col("territory_id")).otherwise(F.lit(UNKNOWN_TERRITORY)).cast("long")
    return c.lines.join(orders.withColumn("territory_id", territory), "order_id").select(
        "order_id", "line_id", "order_day", "customer_id", "product_id", "territory_id", "online_order", "order_qty",
        (F.col("unit_price") * F.col("order_qty")).cast("decimal(30,4)").alias("gross"), "line_total")


def date_dimension(facts: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last order day, with its parts."""
    day = F.col("order_day")
    ends = facts.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first IS NOT NULL")
    return ends.select(F.explode(F.sequence("first", "last")).alias("order_day")).select(
        day, F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.date_format(day, "EEEE").alias("weekday"), (F.weekday(day) >= 5).alias("weekend"))


def territory_dimension(c: Curated) -> DataFrame:
    """Territories with one more row for orders whose territory is unknown."""
    rows = c.t.territory.where("territory_id IS NOT NULL").dropDuplicates(["territory_id"]).select(
        "territory_id", "name", "country_code", "territory_group")
    unknown = c.spark.range(1).select(F.lit(UNKNOWN_TERRITORY).cast("long").alias("territory_id"), F.lit("unknown").alias("name"))
    return rows.unionByName(unknown, allowMissingColumns=True)


def customer_dimension(c: Curated) -> DataFrame:
    """One row per customer with an order: first and last order day and number of orders."""
    day = F.to_date("order_date")
    return c.orders.groupBy("customer_id").agg(
        F.min(day).alias("first_order_day"), F.max(day).alias("last_order_day"), F.count("*").alias("orders"))


def publish_star(c: Curated, folder: str) -> dict[str, str]:
    """Write the fact table, partitioned by order year, and its dimensions; returns their paths.

    Raises ``ValueError`` if a dimension lacks a key of the facts or has one twice.
    """
    paths = {name: os.path.join(folder, name) for name in ("sales", *KEYS)}
    sales_facts(c).withColumn("order_year", F.year("order_day")).write.partitionBy("order_year").parquet(paths["sales"])
    facts = c.spark.read.parquet(paths["sales"])
    for name, rows in {"date": date_dimension(facts), "product": c.products, "territory": territory_dimension(c),
                       "customer": customer_dimension(c)}.items():
        rows.write.parquet(paths[name])
        check_dimension(facts, c.spark.read.parquet(paths[name]), KEYS[name])
    return paths


def check_dimension(facts: DataFrame, dimension: DataFrame, key: str) -> None:
    """Every key in the facts must have exactly one row in the dimension."""
    found = dimension.groupBy(key).agg(F.count("*").alias("rows"))
    wrong = facts.select(key).distinct().join(found, key, "left").where("rows IS NULL OR rows > 1").limit(5).collect()
    if wrong:
        raise ValueError(f"dimension rows of {key} are missing or repeated: {[r[key] for r in wrong]}")


def sales_star_schema(c: Curated) -> DataFrame:
    """Publish the star schema in a new folder under the shared work folder; returns its fact table."""
    paths = publish_star(c, work_dir(c.spark, "star", uuid.uuid4().hex))
    return c.spark.read.parquet(paths["sales"]).drop("order_year")

"""Shipping reports: orders waiting to be shipped, and what shipped goods cost to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.operators.queues import value_of_first
from salescope.plans.curated import Curated
from salescope.session import materialize

REJECTED, CANCELLED = 4, 6
# Lines whose ids share all but these bits are totalled together before single lines are looked at.
LINE_RANGE_BITS = 12


def open_order_backlog(c: Curated) -> DataFrame:
    """Orders taken but not yet shipped on each calendar day, their value, and how many are past their due date.

    An order is open from its order day to the day before it ships. It adds to
    the day it opens and takes away on the day it ships, so the running total
    of these changes is the backlog; no order is repeated for each day. Only
    one row per day with a change goes through the running total.
    """
    orders = c.orders.where(~F.col("status").isin(REJECTED, CANCELLED)).select(
        F.to_date("order_date").alias("taken"), F.col("ship_date").alias("shipped"), "due_date",
        F.coalesce("total_due", F.lit(0)).cast("decimal(19,4)").alias("value"))
    late = F.greatest("taken", F.date_add("due_date", 1))
    opens = F.coalesce(F.col("shipped") > F.col("taken"), F.lit(True))
    turns_late = F.coalesce(F.col("shipped") > late, F.lit(True))

    def change(day, orders, value, overdue):
        return F.struct(day.alias("day"), F.lit(orders).alias("orders"), value.cast("decimal(20,4)").alias("value"),
                        F.lit(overdue).alias("overdue"))

    nothing = F.lit(0)
    changes = F.array(
        change(F.col("taken"), 0, nothing, 0),
        F.when(opens, change(F.col("taken"), 1, F.col("value"), 0)),
        F.when(opens, change(F.col("shipped"), -1, -F.col("value"), 0)),
        F.when(turns_late, change(late, 0, nothing, 1)),
        F.when(turns_late, change(F.col("shipped"), 0, nothing, -1)))
    days = orders.select("taken", F.inline(F.filter(changes, lambda x: x["day"].isNotNull()))).groupBy("day").agg(
        F.sum("orders").alias("orders"), F.sum("value").alias("value"), F.sum("overdue").alias("overdue"),
        F.max("taken").alias("taken"))
    by_day = Window.orderBy("day")
    last = F.max("taken").over(Window.partitionBy())
    totals = days.select(
        "day", *[F.sum(name).over(by_day).alias(name) for name in ("orders", "value", "overdue")],
        F.date_sub(F.lead("day").over(by_day), 1).alias("until"), last.alias("last")).where("day <= last")
    return totals.select(
        F.explode(F.sequence("day", F.least("until", "last"))).alias("day"), F.col("orders").alias("open_orders"),
        F.col("value").cast("decimal(29,4)").alias("open_value"), F.col("overdue").alias("overdue_orders"))


def fifo_cost_of_sales(c: Curated) -> DataFrame:
    """Units, revenue and first-in-first-out cost of each product's goods by the year they were shipped.

    The n-th unit shipped of a product costs what the n-th unit received did.
    Units leave in the order of their ship dates, so the units of a year are
    one stretch of the queue, and their cost is what the units up to its end
    cost less what those up to its start did. Units shipped beyond all that
    was received have no cost.
    """
    shipped = c.orders.where("ship_date IS NOT NULL").select("order_id", F.year("ship_date").alias("year"))
    sold = c.lines.select("order_id", "product_id", "order_qty", "line_total").join(shipped, "order_id").groupBy(
        "product_id", "year").agg(F.sum("order_qty").alias("units"), F.sum("line_total").cast("decimal(29,4)").alias("revenue"))
    bought = c.purchases.select("purchase_id", "order_date")
    stock = materialize(
        c.purchase_lines.where("rule IS NULL AND stocked_qty > 0").join(bought, "purchase_id")
        .select("product_id", "order_date", "line_id", "stocked_qty", "unit_price"))
    received = stock.groupBy("product_id").agg(F.sum("stocked_qty").alias("received"))
    years = Window.partitionBy("product_id").orderBy("year")
    end = F.least(F.sum("units").over(years).cast("decimal(29,2)"), F.coalesce("received", F.lit(0)).cast("decimal(29,2)"))
    ends = materialize(sold.join(received, "product_id", "left").withColumn("end", end).drop("received"))
    costs = value_of_first(
        stock, ends.select("product_id", "end").distinct(), "product_id",
        [F.to_date("order_date"), F.struct("order_date", F.shiftright("line_id", LINE_RANGE_BITS)), F.col("line_id")],
        "stocked_qty", "unit_price", "end", "cost_to_end")
    zero = F.lit(0)
    return ends.join(costs, ["product_id", "end"]).select(
        "year", "product_id", "units", "revenue",
        (F.col("end") - F.lag("end", 1).over(years)).alias("_gained"), "end",
        F.col("cost_to_end"), F.lag("cost_to_end").over(years).alias("_cost_before")).select(
        "year", "product_id", "units", "revenue",
        F.coalesce("_gained", "end").cast("decimal(29,2)").alias("costed_units"),
        (F.col("cost_to_end") - F.coalesce("_cost_before", zero)).cast("decimal(38,6)").alias("cost"))

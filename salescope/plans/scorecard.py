"""Each year's main figures against the year before, over the days that both years have."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.growth import growth_pct
from salescope.plans.curated import Curated
from salescope.plans.rfm import DEFAULT_AS_OF

MEASURES = ("revenue", "expense", "profit", "orders", "customers", "units")
AMOUNT = "decimal(30,4)"


def _roles(day: Column, first: Column, last: Column) -> Column:
    """The years whose comparison a day takes part in: its own, and as the day before a year the next one.

    A day counts only where the same month and day of the other year lies in
    the period too, so 29 February never does.
    """
    def role(months: int, year: Column, earlier: bool) -> Column:
        other = F.add_months(day, months)
        fits = day.between(first, last) & other.between(first, last) & (F.dayofmonth(other) == F.dayofmonth(day))
        leap_day = (F.month(day) == 2) & (F.dayofmonth(day) == 29)
        return F.when(fits & ~leap_day, F.struct(year.alias("year"), F.lit(earlier).alias("earlier")))

    return F.filter(F.array(role(-12, F.year(day), False), role(12, F.year(day) + 1, True)), lambda r: r.isNotNull())


def comparable_days_scorecard(c: Curated, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Revenue, expense, profit, orders, customers and units per year, and a year earlier over the same days.

    The period runs from the first order to ``as_of``. Its first day is read
    beforehand, so that all tables are filtered by plain dates.
    """
    start = c.orders.agg(F.to_date(F.min("order_date"))).first()[0]
    first, last = F.lit(start).cast("date"), F.lit(dt.date.fromisoformat(as_of))

    def placed(df: DataFrame) -> DataFrame:
        return df.select("*", F.inline(_roles(F.to_date("order_date"), first, last)))

    # One row per customer first: counting these rows counts customers.
    per_customer = placed(c.orders.select("order_date", "customer_id", "total_due")).groupBy("year", "earlier", "customer_id").agg(
        F.sum("total_due").alias("revenue"), F.count("*").alias("orders"))
    orders = per_customer.groupBy("year", "earlier").agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"), F.count("*").alias("customers"))
    lines = c.lines.select("order_id", "order_qty").join(placed(c.orders.select("order_id", "order_date")), "order_id")
    units = lines.groupBy("year", "earlier").agg(F.sum("order_qty").alias("units"))
    expense = placed(c.purchases.select("order_date", "total_due")).groupBy("year", "earlier").agg(F.sum("total_due").alias("expense"))
    calendar = c.spark.range(1).select(F.explode(F.sequence(first, last)).alias("order_date"))
    days = placed(calendar).where("NOT earlier").groupBy("year", "earlier").agg(F.count("*").cast("int").alias("days"))

    parts = days
    for part in (orders, units, expense):
        parts = parts.unionByName(part, allowMissingColumns=True)
    sums = ("revenue", "expense", "orders", "customers", "units")

    def total(name: str, earlier: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("earlier") == earlier, F.col(name))), F.lit(0)).cast(AMOUNT)

    years = parts.groupBy("year").agg(
        F.max("days").alias("days"), *[total(m, False).alias(m) for m in sums], *[total(m, True).alias(f"prev_{m}") for m in sums])
    for side in ("", "prev_"):
        years = years.withColumn(f"{side}profit", F.round(f"{side}revenue", 0) - F.round(f"{side}expense", 0))
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast(AMOUNT).alias("value"),
                              F.col(f"prev_{m}").cast(AMOUNT).alias("prev_value")) for m in MEASURES])
    return years.select("year", "days", F.inline(rows)).select(
        "year", "measure", "days", "value", "prev_value", growth_pct("value", "prev_value").alias("growth_pct"))

"""Yearly KPI reports: revenue, expense, profit, territory, quantity, weekday demand,
cost against budget and sales-reason counts.

Every report reads the curated tables (current orders, clean lines, distinct
purchase orders) and is a small chain of aggregations: facts are reduced to
one row per (period, key) before any join or window, so the windows run over
a handful of rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.growth import growth_pct, label_plain
from salescope.operators.breakdown import day_type_average, dimension_total, label_frequency, total_variance
from salescope.operators.growth import net_by_period, period_growth, period_total
from salescope.plans.curated import Curated

MONEY_SUM = T.DecimalType(29, 4)
PROFIT = T.DecimalType(30, 0)

GROWTH_COLS = ["growth_pct", "growth_label"]


def revenue_growth(c: Curated) -> DataFrame:
    """Yearly revenue (sum of total_due of current orders) with growth against the previous year present."""
    yearly = period_total(c.orders, "order_date", "total_due", out="revenue")
    out = period_growth(yearly, "year", "revenue", label="grouped")
    return out.select("year", "revenue", "prev_revenue", *GROWTH_COLS)


def expense_growth(c: Curated) -> DataFrame:
    """Yearly purchasing expense (total_due of distinct purchase orders) with growth."""
    yearly = period_total(c.purchases, "order_date", "total_due", out="expense")
    out = period_growth(yearly, "year", "expense", label="grouped")
    return out.select("year", "expense", "prev_expense", *GROWTH_COLS)


def profit_growth(c: Curated) -> DataFrame:
    """Yearly profit: revenue and expense each rounded to whole units, then subtracted.

    A year present on one side only counts the other side as 0.
    """
    rev = period_total(c.orders, "order_date", "total_due", out="v").select("year", F.round("v", 0).alias("v"))
    exp = period_total(c.purchases, "order_date", "total_due", out="v").select("year", F.round("v", 0).alias("v"))
    profit = net_by_period(rev, exp, "year", "v", out="profit")
    profit = profit.select("year", F.col("profit").cast(PROFIT).alias("profit"))
    out = period_growth(profit, "year", "profit", prev="prev_profit", label="plain")
    return out.select("year", "profit", "prev_profit", *GROWTH_COLS).orderBy("year")


def territory_revenue_growth(c: Curated) -> DataFrame:
    """Yearly revenue per (territory name, country, group) with growth inside each group.

    Orders are first totalled per (year, territory id) -- a few hundred rows --
    and only then looked up in the territory table, so the lookup and the
    regrouping run on that small table. Unknown or null ids form one group.
    """
    orders = c.orders.select(F.year("order_date").alias("year"), "territory_id", "total_due")
    terr = c.t.territory.select("territory_id", F.col("name").alias("territory"), "country_code",
                                "territory_group")
    keys = ["territory", "country_code", "territory_group"]
    grouped = dimension_total(orders, terr, "territory_id", keys, "total_due", by=["year"], out="revenue",
                              small=c.t.is_small("territory"), result_type=MONEY_SUM)
    out = period_growth(grouped, "year", "revenue", by=keys, label="whole")
    ordered = out.orderBy(*[F.col(k).asc_nulls_first() for k in keys], F.col("year").asc_nulls_first())
    return ordered.select("year", *keys, "revenue", "prev_revenue", *GROWTH_COLS)


def _order_quantities(c: Curated) -> DataFrame:
    """Current orders with the summed quantity of their clean lines (null without lines).

    Lines are summed per order before the join, so the join is one-to-one.
    """
    per_order = c.lines.groupBy("order_id").agg(F.sum("order_qty").alias("qty"))
    return c.orders.select("order_id", "order_date").join(per_order, "order_id", "left")


def quantity_growth(c: Curated) -> DataFrame:
    """Units ordered per year (clean lines of current orders) with growth; bigint, no overflow."""
    yearly = period_total(_order_quantities(c), "order_date", "qty", out="quantity")
    yearly = yearly.withColumn("quantity", F.col("quantity").cast("long"))
    out = period_growth(yearly, "year", "quantity", label="plain")
    return out.select("year", "quantity", "prev_quantity", *GROWTH_COLS).orderBy("year")


def weekday_weekend_quantity(c: Curated, truncate: bool = True) -> DataFrame:
    """Per year, mean daily units on weekdays and on weekend days.

    Daily totals are per calendar date; dates whose orders have no clean line
    count nowhere. ``truncate`` cuts the means toward zero to whole numbers.
    """
    daily = day_type_average(_order_quantities(c), "order_date", "qty", truncate=truncate)
    return daily.orderBy("year")


def weekday_weekend_quantity_exact(c: Curated) -> DataFrame:
    """The weekday and weekend daily-unit means kept with their fraction."""
    return weekday_weekend_quantity(c, truncate=False)


def cost_vs_budget(c: Curated) -> DataFrame:
    """One row: total purchase line cost against the total of all recorded standard costs.

    The budget side sums ``standard_cost`` over every cost-history period, with
    no matching of product, period or quantity -- a coarse comparison kept for
    continuity; ``purchase_price_variance`` is the like-for-like version. Both
    totals come from one pass over a tagged union, so there is always exactly
    one row and an empty side gives null.
    """
    actual = c.t.purchase_detail.dropDuplicates(["line_id"])
    budget = c.t.product_cost_history.dropDuplicates(["product_id", "start_date"])
    totals = total_variance(actual, budget, "line_total", "standard_cost", "actual_cost", "budget_cost")
    pct = growth_pct(F.col("actual_cost"), F.col("budget_cost"))
    return totals.select("actual_cost", "budget_cost", pct.alias("growth_pct"),
                         label_plain(pct).alias("growth_label"))


def sales_reason_counts(c: Curated) -> DataFrame:
    """Distinct order-reason links per reason name and type, rarest first.

    Links are counted per reason id first; only that small table meets the
    reason names. Links to unknown reasons form one (null, null, 0) row.
    """
    reasons = c.t.sales_reason.select("reason_id", F.col("name").alias("reason"), "reason_type")
    counts = label_frequency(c.reasons, reasons, "reason_id", ["reason", "reason_type"], out="reason_count",
                             small=c.t.is_small("sales_reason"))
    return counts.orderBy("reason_count", F.col("reason").asc_nulls_first(), F.col("reason_type").asc_nulls_first())


def monthly_revenue_growth(c: Curated) -> DataFrame:
    """Monthly revenue with growth against the previous month present."""
    monthly = c.orders.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.sum("total_due").alias("revenue"))
    out = period_growth(monthly, ["year", "month"], "revenue", label="grouped")
    return out.select("year", "month", "revenue", "prev_revenue", *GROWTH_COLS).orderBy("year", "month")


def revenue_by_channel_growth(c: Curated) -> DataFrame:
    """Yearly orders and revenue of online and of store orders, growth per channel."""
    yearly = c.orders.groupBy(F.year("order_date").alias("year"), "online_order").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_due").alias("revenue"))
    out = period_growth(yearly, "year", "revenue", by=["online_order"], label="grouped")
    return out.select("year", "online_order", "orders", "revenue", "prev_revenue", *GROWTH_COLS)


def salesperson_revenue_growth(c: Curated) -> DataFrame:
    """Yearly orders and revenue per sales person (store orders), growth per person."""
    orders = c.orders.where(F.col("sales_person_id").isNotNull())
    yearly = orders.groupBy(F.year("order_date").alias("year"), "sales_person_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_due").alias("revenue"))
    out = period_growth(yearly, "year", "revenue", by=["sales_person_id"], label=None)
    return out.select("year", "sales_person_id", "orders", "revenue", "prev_revenue", "growth_pct")


def salesperson_quota_attainment(c: Curated) -> DataFrame:
    """Yearly revenue of each sales person against their quota, with the gap and the share attained.

    Persons with orders but no quota, or a quota but no orders, are listed too.
    """
    revenue = (c.orders.where(F.col("sales_person_id").isNotNull())
               .groupBy(F.year("order_date").alias("year"), "sales_person_id").agg(F.sum("total_due").alias("revenue")))
    quotas = c.t.sales_quota.groupBy("year", "sales_person_id").agg(F.max("quota").alias("quota"))
    both = revenue.join(quotas, ["year", "sales_person_id"], "full").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM))
    # Growth from the quota to the quota plus the revenue is the revenue in percent of the quota.
    attained = growth_pct(F.col("revenue") + F.col("quota"), F.col("quota"))
    return both.select("year", "sales_person_id", "revenue", "quota",
                       (F.col("revenue") - F.col("quota")).cast(T.DecimalType(30, 4)).alias("gap"),
                       attained.alias("attainment_pct"))


def vendor_spend_growth(c: Curated) -> DataFrame:
    """Yearly purchase orders and spend per vendor, growth per vendor."""
    yearly = c.purchases.groupBy(F.year("order_date").alias("year"), "vendor_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("total_due").alias("spend"))
    out = period_growth(yearly, "year", "spend", by=["vendor_id"], label=None)
    return out.select("year", "vendor_id", "purchases", "spend", "prev_spend", "growth_pct")


# Order status codes of the order header and their names.
ORDER_STATUS_NAMES = {1: "in process", 2: "approved", 3: "backordered", 4: "rejected", 5: "shipped", 6: "cancelled"}


def order_status_funnel(c: Curated) -> DataFrame:
    """Current orders per order year and status, with each status's share of the year's orders.

    Follows how many orders of a year are still in process, approved, back
    ordered, rejected, shipped or cancelled. The yearly total comes from a
    window over the already aggregated (year, status) rows, a few dozen rows.
    """
    names = F.create_map(*[x for code, name in ORDER_STATUS_NAMES.items() for x in (F.lit(code), F.lit(name))])
    counts = c.orders.groupBy(F.year("order_date").alias("year"), "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_due").alias("revenue"))
    share = F.col("orders").cast("double") / F.sum("orders").over(Window.partitionBy("year"))
    return counts.select("year", "status", names[F.col("status")].alias("status_name"), "orders", "revenue",
                         share.alias("order_share"))


def ship_method_freight(c: Curated) -> DataFrame:
    """Freight per order year and ship method, its share of the subtotal, and growth per method."""
    yearly = c.orders.groupBy(F.year("order_date").alias("year"), "ship_method_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("freight").alias("freight"), F.sum("subtotal").alias("subtotal"))
    share = F.col("freight").cast("double") / F.nullif(F.col("subtotal"), F.lit(0)).cast("double")
    out = period_growth(yearly.withColumn("freight_share", share), "year", "freight", by=["ship_method_id"],
                        label=None)
    return out.select("year", "ship_method_id", "orders", "subtotal", "freight_share", "freight", "prev_freight",
                      "growth_pct")


def special_offer_uplift(c: Curated) -> DataFrame:
    """Per order year and special offer: orders, lines, units, mean discount and revenue, with revenue growth.

    Weighs how deep an offer's discount is against the volume it carries.
    Clean lines and current orders are both clustered by order id, so the join
    that gives each line its order year needs no further shuffle of the lines;
    the per-offer sums are partial (map-side) before their shuffle, so an offer
    that carries most lines is no hot spot.
    """
    dated = c.lines.join(c.orders.select("order_id", F.year("order_date").alias("year")), "order_id", "inner")
    yearly = dated.groupBy("year", "special_offer_id").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("order_qty").cast("long").alias("quantity"),
        F.avg("unit_price_discount").cast("double").alias("avg_discount"),
        F.sum("line_total").alias("revenue"))
    out = period_growth(yearly, "year", "revenue", by=["special_offer_id"], label=None)
    return out.select("year", "special_offer_id", "orders", "lines", "quantity", "avg_discount", "revenue",
                      "prev_revenue", "growth_pct")

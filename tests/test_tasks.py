"""Order tables are spread over more tasks as they grow, so that no task's share of them grows."""

import math
import re

import pytest

from salescope import jobs
from salescope.operators import lookup
from salescope.sources import tables

REPORTS = [
    "subcategory_revenue_growth",
    "subcategory_revenue_per_order",
    "other_revenue_growth",
    "category_tree_revenue",
    "focus_revenue_growth",
    "quantity_growth",
    "weekday_weekend_quantity",
    "weekday_weekend_quantity_exact",
    "comparable_days_scorecard",
    "product_sales_lifecycle",
    "revenue_expense_by_category",
    "discount_cost",
    "segment_product_preferences",
    "order_subtotal_reconciliation",
    "order_line_quarantine",
    "late_arrival_restatement",
    "revenue_change_drivers",
]


@pytest.mark.parametrize("name", REPORTS)
def test_orders_and_lines_are_spread_by_their_number(spark, sf0001, monkeypatch, name):
    monkeypatch.setattr(tables, "HEADERS_PER_TASK", 20)
    tasks = math.ceil(spark.read.parquet(f"{sf0001}/order_header.parquet").count() / 20)
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert {int(n) for n in re.findall(r"hashpartitioning\(order_id#\d+L?, (\d+)\)", plan)} == {tasks}


def exact(rows):
    """Rows in any order; doubles to 12 digits, as their sums depend on the order of adding."""
    return sorted(str([float(f"{v:.12g}") if isinstance(v, float) else v for v in row]) for row in rows)


# Reports that read lines of known products, and so look up each line's product.
BY_PRODUCT = [
    "subcategory_revenue_per_order",
    "other_revenue_growth",
    "focus_revenue_growth",
    "quantity_growth",
    "weekday_weekend_quantity",
    "weekday_weekend_quantity_exact",
    "comparable_days_scorecard",
    "product_sales_lifecycle",
    "revenue_expense_by_category",
    "discount_cost",
    "segment_product_preferences",
    "order_subtotal_reconciliation",
    "order_line_quarantine",
    "revenue_change_drivers",
]
# Joins of totals per product, which are as few as the catalogue's rows.
OF_TOTALS = {"product_sales_lifecycle": 1, "revenue_change_drivers": 1}


@pytest.mark.parametrize("name", BY_PRODUCT)
def test_large_catalogues_are_looked_up_in_as_many_tasks(spark, sf0001, monkeypatch, name):
    expected = getattr(jobs, name)(spark, sf0001).collect()
    monkeypatch.setattr(tables, "HEADERS_PER_TASK", 20)
    monkeypatch.setattr(lookup, "fits_broadcast", lambda *args, **kwargs: False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = getattr(jobs, name)(spark, sf0001)
        plan = report._jdf.queryExecution().executedPlan().toString()
        rows = report.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    headers = {math.ceil(spark.read.parquet(f"{sf0001}/{table}.parquet").count() / 20) for table in ("order_header", "purchase_header")}
    joins = re.findall(r"(\w+Join) \[product_id", plan)
    assert "ShuffledHashJoin" in joins and joins.count("SortMergeJoin") == OF_TOTALS.get(name, 0)
    looked_up = re.findall(r"hashpartitioning\(product_id#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan)
    assert looked_up and {int(n) for n in looked_up} <= headers
    assert exact(rows) == exact(expected)

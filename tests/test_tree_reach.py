"""Deep hierarchies by hand, and customer reach against exact counts."""

import pytest
from pyspark.sql import functions as F

from salescope import jobs
from salescope.operators.hierarchy import ancestors, tree_total

NODES = "node_type string, node_id long, parent_type string, parent_id long"


def test_four_levels_and_lost_parents(spark):
    nodes = spark.createDataFrame(
        [("p", 1, "s", 1), ("p", 2, "s", 2), ("p", 3, "s", 9), ("s", 1, "s", 2), ("s", 2, "c", 1), ("c", 1, None, None)], NODES)
    orders = spark.createDataFrame([(1, "2020-05-01", "10"), (2, "2020-06-01", None)], "order_id long, order_date string, total_due string").select(
        "order_id", F.col("order_date").cast("timestamp_ntz").alias("order_date"), F.col("total_due").cast("decimal(19,4)").alias("total_due"))
    lines = spark.createDataFrame([(1, 1, 5), (1, 1, 6), (1, 2, 7), (2, 3, 8)], "order_id long, p long, line_total int").withColumn(
        "line_total", F.col("line_total").cast("decimal(19,4)"))
    found = {(r.node_type, r.node_id): (r.depth, r.orders, r.revenue and int(r.revenue), int(r.line_revenue))
             for r in tree_total(orders, lines, nodes, "p", "p").collect()}
    assert found == {
        ("all", 0): (0, 2, 30, 26), ("c", 1): (1, 1, 30, 18), ("s", 2): (2, 1, 30, 18), ("s", 1): (3, 1, 20, 11),
        ("p", 1): (4, 1, 20, 11), ("p", 2): (3, 1, 10, 7), ("p", 3): (1, 1, None, 8)}


def test_cycles_are_refused(spark):
    for rows in ([("a", 1, "a", 1)], [("a", 1, "a", 2), ("a", 2, "a", 3), ("a", 3, "a", 2)]):
        with pytest.raises(ValueError):
            ancestors(spark.createDataFrame(rows, NODES))


def test_reach_is_close_to_exact_counts(spark, sf001):
    orders = jobs.order_current(spark, sf001).select("order_date", "territory_id", "customer_id").toPandas()
    found = jobs.customer_reach_rollup(spark, sf001).toPandas()
    orders["territory_id"] = orders["territory_id"].fillna(-9)
    rows = 0
    for period, letter in (("month", "M"), ("quarter", "Q"), ("year", "Y")):
        start = orders["order_date"].dt.to_period(letter).dt.start_time.dt.date
        for whole in (False, True):
            exact = orders.groupby([start] if whole else [start, "territory_id"])["customer_id"].agg(["size", "nunique"])
            part = found[(found.period == period) & (found.all_territories == whole)]
            got = {(r.period_start if whole else (r.period_start, -9 if r.territory_id != r.territory_id else r.territory_id)):
                   (r.orders, r.customers_estimate) for r in part.itertuples()}
            assert set(got) == set(exact.index)
            for key, (size, customers) in exact.iterrows():
                assert got[key][0] == size and abs(got[key][1] - customers) <= (0.05 * customers if customers >= 100 else 0)
            rows += len(exact)
    assert rows == len(found)

"""Shipping reports on small tables made up for the tests, and the queue search against plain addition."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from salescope.operators.queues import value_of_first
from salescope.plans import fulfilment
from salescope.plans.curated import Curated
from salescope.sources.tables import load_tables


def _day(text):
    return dt.date.fromisoformat(text)


def test_value_of_first_equals_plain_addition(spark):
    rng = random.Random(7)
    lots = [(queue, rng.randrange(5), number, Decimal(rng.randrange(1, 900)) / 100, Decimal(rng.randrange(10 ** 6)) / 10000)
            for queue in (1, 2) for number in range(60)]
    marks = []
    for queue in (1, 2):
        length = sum(lot[3] for lot in lots if lot[0] == queue)
        marks += [(queue, mark) for mark in {Decimal(0), length, *(Decimal(rng.randrange(int(length * 100))) / 100 for _ in range(8))}]

    def brute(queue, left):
        worth = Decimal(0)
        for _, _, _, quantity, value in sorted(lot for lot in lots if lot[0] == queue):
            worth += min(quantity, left) * value
            left -= min(quantity, left)
        return worth

    items = spark.createDataFrame(lots, "queue int, day int, number int, quantity decimal(9,2), value decimal(19,4)")
    order = [F.col("day"), F.shiftright("number", 3), F.col("number")]
    found = value_of_first(items, spark.createDataFrame(marks, "queue int, mark decimal(29,2)"), "queue", order).collect()
    assert sorted((r.queue, r.mark, r.mark_value) for r in found) == sorted((q, m, brute(q, m)) for q, m in marks)


def _backlog(spark, sf0001, rows):
    orders = spark.createDataFrame(
        rows, "order_id long, status int, order_date timestamp_ntz, due_date date, ship_date date, total_due decimal(19,4)")
    result = fulfilment.open_order_backlog(Curated(load_tables(spark, sf0001), orders=orders))
    return [(r.day.day, r.open_orders, int(r.open_value), r.overdue_orders) for r in result.orderBy("day").collect()]


def test_backlog_counts_each_open_day(spark, sf0001):
    at = dt.datetime(2014, 1, 1, 9)
    rows = [
        (1, 5, at, _day("2014-01-02"), _day("2014-01-04"), Decimal(10)),           # open on the 1st to 3rd, late on the 3rd
        (2, 5, at, _day("2014-01-09"), _day("2014-01-01"), Decimal(20)),           # shipped on its order day
        (3, 6, at, _day("2014-01-01"), None, Decimal(40)),                         # cancelled
        (4, 1, at + dt.timedelta(5), _day("2014-01-05"), None, None),              # due before it was taken, never shipped
        (5, 5, at + dt.timedelta(6), _day("2014-01-20"), _day("2014-02-01"), Decimal(80)),
    ]
    assert _backlog(spark, sf0001, rows) == [
        (1, 1, 10, 0), (2, 1, 10, 0), (3, 1, 10, 1), (4, 0, 0, 0), (5, 0, 0, 0), (6, 1, 0, 1), (7, 2, 80, 1)]
    assert _backlog(spark, sf0001, []) == []

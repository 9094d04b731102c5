"""The star schema's dimensions: every fact row joins each of them exactly once."""

import datetime as dt

import pytest

from salescope import jobs
from salescope.plans import star


def test_joining_all_dimensions_keeps_each_fact_once(spark, sf0001, tmp_path):
    paths = star.publish_star(jobs.curated(spark, sf0001), str(tmp_path / "star"))
    facts = spark.read.parquet(paths["sales"])
    joined = facts
    for name, key in star.KEYS.items():
        joined = joined.join(spark.read.parquet(paths[name]), key)
    assert joined.count() == facts.count() == facts.select("line_id").distinct().count() > 0
    assert facts.where("territory_id = -1").count() > 0
    days = [r.order_day for r in spark.read.parquet(paths["date"]).orderBy("order_day").collect()]
    assert days == [days[0] + dt.timedelta(i) for i in range(len(days))]
    assert (days[0], days[-1]) == tuple(facts.selectExpr("min(order_day)", "max(order_day)").first())


def test_missing_and_repeated_dimension_rows_are_refused(spark):
    facts = spark.createDataFrame([(1,), (2,)], "product_id long")
    star.check_dimension(facts, spark.createDataFrame([(1,), (2,), (3,)], "product_id long"), "product_id")
    for rows in ([(1,)], [(1,), (2,), (2,)]):
        with pytest.raises(ValueError):
            star.check_dimension(facts, spark.createDataFrame(rows, "product_id long"), "product_id")

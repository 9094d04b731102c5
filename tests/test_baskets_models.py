"""Frequent itemsets against brute-force counting, and the models on held-out data."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from salescope import jobs
from tests.golden import golden_curated


def test_distinct_customers_approx_is_close(spark, sf001):
    exact = {(r["year"], r["territory_id"]): r["customers"]
             for r in jobs.distinct_customers_yearly(spark, sf001).where(~F.col("all_territories")).collect()}
    for r in jobs.distinct_customers_approx(spark, sf001).collect():
        truth = exact[(r["year"], r["territory_id"])]
        if truth < 100:
            assert r["customers_estimate"] == truth
        else:
            assert abs(r["customers_estimate"] - truth) <= 0.05 * truth

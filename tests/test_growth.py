"""Exact growth percentages and their labels."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.functions.growth import growth_pct, label_grouped, label_plain, label_whole


@pytest.fixture(scope="module")
def frame(spark):
    rows = [
        (Decimal("1001249.9996"), Decimal("1000000")),  # 0.1249...% must not round up
        (Decimal("801"), Decimal("800")),                # exactly 0.125% rounds away from zero
        (Decimal("13000.5"), Decimal("801")),
        (Decimal("400"), Decimal("-200")),               # negative base keeps its sign
        (Decimal("1"), Decimal("0")),                    # zero base: no growth
        (None, Decimal("5")),                            # null current: no growth
        (Decimal("300"), Decimal("300.5")),              # whole label must not print -0.00
        (Decimal("5"), Decimal("5")),
    ]
    return spark.createDataFrame(rows, "cur decimal(29,4), prev decimal(29,4)")


def test_percentages_and_labels(frame):
    pct = growth_pct(F.col("cur"), F.col("prev"))
    out = frame.select(pct.alias("p"), label_grouped(pct).alias("g"), label_plain(pct).alias("t"),
                       label_whole(F.col("cur"), F.col("prev")).alias("w")).collect()
    got = [(None if r["p"] is None else str(r["p"]), r["g"], r["t"], r["w"]) for r in out]
    assert got == [
        ("0.12", "0.12%", "0.12%", "0.00%"),
        ("0.13", "0.13%", "0.13%", "0.00%"),
        ("1523.03", "1,523.03%", "1523.03%", "1523.00%"),
        ("-300.00", "-300.00%", "-300.00%", "-300.00%"),
        (None, None, None, None),
        (None, None, None, None),
        ("-0.17", "-0.17%", "-0.17%", "0.00%"),
        ("0.00", "0.00%", "0.00%", "0.00%"),
    ]


def test_large_integer_counts(spark):
    df = spark.createDataFrame([(300_000_000, 100_000_000)], "cur long, prev long")
    assert str(df.select(growth_pct("cur", "prev").alias("p")).first()["p"]) == "200.00"

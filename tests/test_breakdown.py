"""The breakdown operators on small hand-made rows, including nulls, misses and empty sides."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salescope.functions.growth import percent_label


def test_percent_label_styles(spark):
    df = spark.createDataFrame([(Decimal("13000.5"), Decimal("801")), (Decimal("1"), Decimal("0"))],
                               "cur decimal(29,4), prev decimal(29,4)")
    out = df.select(*[percent_label(F.col("cur"), F.col("prev"), s).alias(s)
                      for s in ("grouped", "plain", "whole")]).collect()
    assert [tuple(r) for r in out] == [("1,523.03%", "1523.03%", "1523.00%"), (None, None, None)]

"""Period totals and period-over-period growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.growth import growth_pct, percent_label


def period_total(df: DataFrame, time: str, value: str, by: Sequence[str] = (),
                 out: str | None = None) -> DataFrame:
    """Sum ``value`` per calendar year of ``time`` and optional keys.

    The aggregate is partial on the map side, so hot keys are combined before
    the shuffle and the shuffled volume is one row per (task, group).
    """
    return (df.groupBy(F.year(time).alias("year"), *by)
              .agg(F.sum(value).alias(out or value)))


def period_growth(df: DataFrame, period: Sequence[str] | str, value: str, by: Sequence[str] = (),
                  prev: str | None = None, label: str | None = "grouped",
                  pct: str | None = "growth_pct") -> DataFrame:
    """Add the previous observed value and the growth percentage against it.

    "Previous" is the previous row of the same ``by`` group in ``period``
    order, not necessarily the previous calendar period; gaps are not filled.
    The input is already one row per (period, by), i.e. small: the window runs
    per ``by`` group (a single partition when ``by`` is empty).
    """
    period = [period] if isinstance(period, str) else list(period)
    prev = prev or f"prev_{value}"
    w = Window.partitionBy(*by).orderBy(*period) if by else Window.orderBy(*period)
    out = df.withColumn(prev, F.lag(value).over(w))
    if pct:
        out = out.withColumn(pct, growth_pct(F.col(value), F.col(prev)))
    if label:
        out = out.withColumn("growth_label", _label(label, value, prev, pct))
    return out


def _label(style: str, value: str, prev: str, pct: str | None) -> Column:
    return percent_label(F.col(value), F.col(prev), style, F.col(pct) if pct else None)


def net_by_period(inflow: DataFrame, outflow: DataFrame, period: str, value: str,
                  out: str = "net") -> DataFrame:
    """Align two per-period series, count a missing side as 0, and subtract.

    Both inputs are one row per ``period``; the full outer join keeps periods
    present on either side.
    """
    a = inflow.select(period, F.col(value).alias("_in"))
    b = outflow.select(period, F.col(value).alias("_out"))
    joined = a.join(b, period, "full")
    return joined.select(
        period,
        (F.coalesce("_in", F.lit(0)) - F.coalesce("_out", F.lit(0))).alias(out),
    )

"""Exact percentage growth and its text labels, as column expressions.

Plain decimal division of two ``decimal(29,4)`` sums rounds twice in Spark
(the quotient is cut to the result scale, then rounded again), which can move a
label by 0.01. Instead the percentage is computed in integer arithmetic,
truncated toward zero at thousandths, and rounded once. Rounding at hundredths
(or whole numbers) only depends on the digits up to the thousandth, so the
result equals rounding the exact ratio half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PCT_TYPE = T.DecimalType(22, 2)
_THOUSANDTH = Decimal("0.001")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def growth_thousandths(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) / previous * 100`` truncated to thousandths, as a long.

    Null when either side is null or ``previous`` is 0; a negative base keeps
    its sign (-200 to 400 gives -300%).
    """
    cur, prev = _col(current), _col(previous)
    numerator = (cur - prev) * F.lit(100000)
    return F.call_function("div", numerator, F.nullif(prev, F.lit(0)))


def growth_exact(current: Column | str, previous: Column | str) -> Column:
    """Growth percentage with three decimals, truncated toward zero (decimal(22,3))."""
    t = growth_thousandths(current, previous)
    return (t.cast(T.DecimalType(20, 0)) * F.lit(_THOUSANDTH)).cast(T.DecimalType(22, 3))


def growth_pct(current: Column | str, previous: Column | str, scale: int = 2) -> Column:
    """Growth percentage rounded half away from zero to ``scale`` decimals."""
    return F.round(growth_exact(current, previous), scale).cast(PCT_TYPE)


def label_grouped(pct: Column) -> Column:
    """``1,523.03%``: thousands separators, two decimals. ``pct`` is already rounded."""
    return F.concat(F.format_number(pct, 2), F.lit("%"))


def label_plain(pct: Column) -> Column:
    """``1523.03%``: no separators, two decimals."""
    return F.concat(pct.cast(PCT_TYPE).cast("string"), F.lit("%"))


def label_whole(current: Column | str, previous: Column | str) -> Column:
    """The percentage rounded to a whole number, printed with two decimals: ``2295.00%``."""
    whole = F.round(growth_exact(current, previous), 0)
    return F.concat(whole.cast(PCT_TYPE).cast("string"), F.lit("%"))


LABEL_STYLES = {"grouped": label_grouped, "plain": label_plain}


def percent_label(current: Column | str, previous: Column | str, style: str = "grouped",
                  pct: Column | None = None) -> Column:
    """Growth of ``current`` over ``previous`` as text in one of three styles.

    ``grouped`` gives ``1,523.03%``, ``plain`` ``1523.03%`` and ``whole`` the
    exact ratio rounded to a whole number, printed ``2295.00%``. ``pct`` may
    pass an already computed ``growth_pct`` column. Null when growth is null.
    """
    if style == "whole":
        return label_whole(current, previous)
    if style not in LABEL_STYLES:
        raise ValueError(f"unknown label style {style!r}")
    return LABEL_STYLES[style](pct if pct is not None else growth_pct(current, previous))

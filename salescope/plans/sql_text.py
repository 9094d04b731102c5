"""Building blocks for the DuckDB statements that restate each report in plain SQL.

The statements are an independent second derivation of the reports, run by the
test suite over the same Parquet tables registered as views under their table
names. Growth percentages are computed in 128-bit integers so the SQL side is
exact too.
"""

from __future__ import annotations

# Current version of every order, and the clean order lines.
CURRENT_ORDERS = """oc AS (
  SELECT * FROM order_header
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC) = 1
)"""

CLEAN_LINES = """cl AS (
  SELECT DISTINCT d.* FROM order_detail d
  WHERE d.order_id IN (SELECT order_id FROM order_header)
    AND d.product_id IN (SELECT product_id FROM product)
    AND d.order_qty > 0
)"""

PURCHASES = """pc AS (SELECT DISTINCT * FROM purchase_header)"""

HIERARCHY = """ph AS (
  SELECT p.product_id, p.name AS product_name, p.subcategory_id, s.name AS subcategory,
         s.category_id, c.name AS category, p.finished_goods
  FROM product p
  LEFT JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
  LEFT JOIN product_category c ON c.category_id = s.category_id
)"""


def scaled(x: str, scale: int) -> str:
    """An exact decimal with at most ``scale`` decimals as a 128-bit integer of units of 10^-scale."""
    if scale == 0:
        return f"CAST({x} AS HUGEINT)"
    return f"CAST(CAST({x} AS DECIMAL(38,{scale})) * {10 ** scale} AS HUGEINT)"


def thousandths(cur: str, prev: str, scale: int = 4) -> str:
    """(cur - prev) / prev * 100 truncated toward zero at thousandths; null for a 0 or null base."""
    c, p = scaled(cur, scale), scaled(prev, scale)
    return f"(({c} - {p}) * 100000 // NULLIF({p}, 0))"


def _round_div(t: str, unit: int) -> str:
    return f"(CASE WHEN {t} >= 0 THEN ({t} + {unit // 2}) // {unit} ELSE -((-{t} + {unit // 2}) // {unit}) END)"


def pct(t: str) -> str:
    """Percentage rounded half away from zero to two decimals, as DECIMAL(22,2)."""
    return f"CAST(CAST({_round_div(t, 10)} AS DECIMAL(22,0)) * 0.01 AS DECIMAL(22,2))"


def label(style: str, t: str) -> str:
    if style == "grouped":
        return f"(format('{{:,.2f}}', {pct(t)}) || '%')"
    if style == "plain":
        return f"(CAST({pct(t)} AS VARCHAR) || '%')"
    if style == "whole":
        return f"(CAST(CAST(CAST({_round_div(t, 1000)} AS DECIMAL(22,0)) AS DECIMAL(22,2)) AS VARCHAR) || '%')"
    raise ValueError(style)


def growth_query(ctes: list[str], base: str, period: list[str], value: str, value_type: str,
                 prev: str | None = None, by: list[str] | None = None, style: str | None = "grouped",
                 scale: int = 4, extra: list[str] | None = None, order_by: str | None = None,
                 key_cols: list[str] | None = None) -> str:
    """A full statement: ``base`` (one row per period and group) plus previous value and growth."""
    prev = prev or f"prev_{value}"
    by = by or []
    extra = extra or []
    part = f"PARTITION BY {', '.join(by)} " if by else ""
    window = f"OVER ({part}ORDER BY {', '.join(period)})"
    keys = key_cols if key_cols is not None else period + by
    t = thousandths(value, prev, scale)
    cols = [*keys, *extra, f"CAST({value} AS {value_type}) AS {value}", f"CAST({prev} AS {value_type}) AS {prev}",
            f"{pct(t)} AS growth_pct"]
    if style:
        cols.append(f"{label(style, t)} AS growth_label")
    with_clause = ",\n".join([*ctes, f"base AS ({base})",
                              f"lagged AS (SELECT *, LAG({value}) {window} AS {prev} FROM base)"])
    sql = f"WITH {with_clause}\nSELECT {', '.join(cols)} FROM lagged"
    if order_by:
        sql += f"\nORDER BY {order_by}"
    return sql

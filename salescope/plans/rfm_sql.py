"""Plain-SQL (DuckDB) statements of the segmentation reports, using the textbook
``percent_rank()`` window that the distributed cut-value method replaces."""

from salescope.operators.segments import SEGMENT_RULES
from salescope.plans.sql_text import CLEAN_LINES, CURRENT_ORDERS, HIERARCHY, growth_query

_SEGMENT_CASE = "CASE " + " ".join(f"WHEN code LIKE '{p}' THEN '{name}'" for p, name in SEGMENT_RULES) + " END"


def _band(rank: str) -> str:
    return f"CASE WHEN {rank} <= 0.25 THEN 1 WHEN {rank} <= 0.5 THEN 2 WHEN {rank} <= 0.75 THEN 3 ELSE 4 END"


def _scored(partition: str = "", code: str = "m_score, f_score, r_score") -> str:
    """CTEs ``m`` (metrics, defined by the caller) -> ``r`` -> ``s`` -> ``g`` (with code and segment)."""
    part = f"PARTITION BY {partition} " if partition else ""
    digits = " || ".join(f"CAST({d.strip()} AS VARCHAR)" for d in code.split(","))
    return f"""r AS (
  SELECT *, percent_rank() OVER ({part}ORDER BY revenue) AS pm,
            percent_rank() OVER ({part}ORDER BY order_count) AS pf,
            percent_rank() OVER ({part}ORDER BY gap_days DESC) AS pr FROM m),
s AS (SELECT *, {_band('pm')} AS m_score, {_band('pf')} AS f_score, {_band('pr')} AS r_score FROM r),
c AS (SELECT *, {digits} AS code FROM s),
g AS (SELECT *, {_SEGMENT_CASE} AS segment FROM c)"""


_METRICS = """m AS (
  SELECT customer_id, SUM(subtotal) AS revenue, COUNT(DISTINCT order_number) AS order_count,
         CAST(DATE '2014-06-30' - CAST(MAX(order_date) AS DATE) AS INTEGER) AS gap_days
  FROM oc GROUP BY 1)"""

_OUT = """customer_id, CAST(revenue AS DECIMAL(29,4)) AS revenue, m_score, CAST(order_count AS BIGINT) AS order_count,
       f_score, gap_days, r_score, code, segment"""

RFM_SEGMENTS_SQL = f"""WITH {CURRENT_ORDERS}, {_METRICS}, {_scored()}
SELECT {_OUT} FROM g WHERE segment IS NOT NULL"""

RFM_SEGMENTS_RFM_ORDER_SQL = f"""WITH {CURRENT_ORDERS}, {_METRICS}, {_scored(code='r_score, f_score, m_score')}
SELECT {_OUT} FROM g WHERE segment IS NOT NULL"""

_SEGMENTED = f"{_METRICS}, {_scored()}, seg AS (SELECT customer_id, segment FROM g WHERE segment IS NOT NULL)"

RFM_SEGMENT_GROWTH_SQL = growth_query(
    [CURRENT_ORDERS, _SEGMENTED],
    """SELECT CAST(year(o.order_date) AS INTEGER) AS year, s.segment, COUNT(*) AS activity
       FROM oc o JOIN seg s ON s.customer_id = o.customer_id GROUP BY 1, 2""",
    ["year"], "activity", "BIGINT", by=["segment"], scale=0, order_by="segment, year")

RFM_SEGMENT_CUSTOMER_GROWTH_SQL = growth_query(
    [CURRENT_ORDERS, _SEGMENTED],
    """SELECT CAST(year(o.order_date) AS INTEGER) AS year, s.segment, COUNT(DISTINCT o.customer_id) AS activity
       FROM oc o JOIN seg s ON s.customer_id = o.customer_id GROUP BY 1, 2""",
    ["year"], "activity", "BIGINT", by=["segment"], scale=0, order_by="segment, year")

_SNAPSHOT_METRICS = """snaps AS (SELECT * FROM (VALUES (DATE '2011-12-31'), (DATE '2012-12-31'),
                                           (DATE '2013-12-31'), (DATE '2014-06-30')) v(d)),
m AS (
  SELECT s.d AS snapshot_date, o.customer_id, SUM(o.subtotal) AS revenue,
         COUNT(DISTINCT o.order_number) AS order_count,
         CAST(s.d - CAST(MAX(o.order_date) AS DATE) AS INTEGER) AS gap_days
  FROM oc o JOIN snaps s ON CAST(o.order_date AS DATE) <= s.d GROUP BY 1, 2)"""

RFM_YEARLY_SNAPSHOT_SQL = f"""WITH {CURRENT_ORDERS}, {_SNAPSHOT_METRICS}, {_scored('snapshot_date')}
SELECT snapshot_date, customer_id, CAST(revenue AS DECIMAL(29,4)) AS revenue,
       CAST(order_count AS BIGINT) AS order_count, gap_days, code, segment
FROM g WHERE segment IS NOT NULL"""

RFM_SEGMENT_TRANSITIONS_SQL = f"""WITH {CURRENT_ORDERS}, {_SNAPSHOT_METRICS}, {_scored('snapshot_date')},
everyone AS (SELECT snapshot_date, customer_id, COALESCE(segment, 'Unsegmented') AS seg FROM g),
pairs AS (SELECT * FROM (VALUES (DATE '2011-12-31', DATE '2012-12-31'), (DATE '2012-12-31', DATE '2013-12-31'),
                               (DATE '2013-12-31', DATE '2014-06-30')) v(a, b))
SELECT p.a AS from_date, p.b AS to_date, COALESCE(e.seg, 'New') AS from_segment, l.seg AS to_segment,
       COUNT(*) AS customers
FROM pairs p
JOIN everyone l ON l.snapshot_date = p.b
LEFT JOIN everyone e ON e.snapshot_date = p.a AND e.customer_id = l.customer_id
GROUP BY 1, 2, 3, 4"""

CUSTOMER_REVENUE_DECILES_SQL = f"""WITH {CURRENT_ORDERS},
m AS (SELECT customer_id, SUM(subtotal) AS revenue FROM oc GROUP BY 1),
r AS (SELECT *, rank() OVER (ORDER BY revenue) - 1 AS below, COUNT(*) OVER () AS n, SUM(revenue) OVER () AS tot
      FROM m)
SELECT customer_id, CAST(revenue AS DECIMAL(29,4)) AS revenue,
       CAST(CASE WHEN n = 1 THEN 1 ELSE GREATEST(1, (below * 10 + n - 2) // (n - 1)) END AS INTEGER) AS decile,
       CAST(revenue AS DOUBLE) / CAST(NULLIF(tot, 0) AS DOUBLE) AS revenue_share
FROM r"""

SEGMENT_PRODUCT_PREFERENCES_SQL = f"""WITH {CURRENT_ORDERS}, {CLEAN_LINES}, {HIERARCHY}, {_SEGMENTED},
b AS (
  SELECT segment, customer_id, category, subcategory, line_total
  FROM cl JOIN oc USING (order_id) JOIN ph USING (product_id) LEFT JOIN seg USING (customer_id)
),
cells AS (
  SELECT segment, category, subcategory, count(DISTINCT customer_id) AS customers, sum(line_total) AS line_revenue
  FROM b GROUP BY ALL
)
SELECT segment, category, subcategory, customers, line_revenue,
       CAST(line_revenue AS DOUBLE) / nullif(sum(line_revenue) OVER (PARTITION BY segment), 0) AS revenue_share,
       revenue_share * (sum(line_revenue) OVER ())
         / nullif(sum(line_revenue) OVER (PARTITION BY category, subcategory), 0) AS preference
FROM cells QUALIFY segment IS NOT NULL"""

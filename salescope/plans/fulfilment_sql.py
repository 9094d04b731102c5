"""Plain SQL for the shipping reports: every order on every day, and every shipped line against every lot of its product."""

from __future__ import annotations

from salescope.plans.sql_text import CLEAN_LINES, CURRENT_ORDERS, PURCHASES

OPEN_ORDER_BACKLOG_SQL = f"""
WITH {CURRENT_ORDERS},
o AS (SELECT *, CAST(order_date AS DATE) AS taken FROM oc WHERE status NOT IN (4, 6)),
days AS (SELECT CAST(unnest(generate_series(min(taken), max(taken), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, count(order_id) AS open_orders, CAST(coalesce(sum(total_due), 0) AS DECIMAL(29,4)) AS open_value,
       count(order_id) FILTER (due_date < day) AS overdue_orders
FROM days LEFT JOIN o ON o.taken <= day AND (ship_date IS NULL OR ship_date > day)
GROUP BY day
"""

FIFO_COST_OF_SALES_SQL = f"""
WITH {CURRENT_ORDERS}, {CLEAN_LINES}, {PURCHASES},
sold AS (
  SELECT product_id, year(ship_date) AS year, order_qty, line_total, cl.line_id,
         sum(order_qty) OVER (PARTITION BY product_id ORDER BY ship_date, line_id) AS upto
  FROM cl JOIN oc USING (order_id) WHERE ship_date IS NOT NULL
),
lots AS (
  SELECT product_id, unit_price, stocked_qty,
         sum(stocked_qty) OVER (PARTITION BY product_id ORDER BY pc.order_date, line_id) AS upto
  FROM (SELECT DISTINCT * FROM purchase_detail) d JOIN pc USING (purchase_id)
  WHERE product_id IN (SELECT product_id FROM product) AND d.order_qty > 0 AND received_qty IS NOT NULL AND stocked_qty > 0
),
met AS (
  SELECT s.line_id, l.unit_price,
         least(s.upto, l.upto) - greatest(s.upto - s.order_qty, l.upto - l.stocked_qty) AS units
  FROM sold s JOIN lots l ON l.product_id = s.product_id AND l.upto - l.stocked_qty < s.upto AND s.upto - s.order_qty < l.upto
),
costs AS (SELECT line_id, sum(units) AS units, sum(units * unit_price) AS cost FROM met GROUP BY line_id)
SELECT year, product_id, CAST(sum(order_qty) AS BIGINT) AS units, sum(line_total) AS revenue,
       coalesce(sum(costs.units), 0) AS costed_units, coalesce(sum(cost), 0) AS cost
FROM sold LEFT JOIN costs USING (line_id)
GROUP BY year, product_id
"""

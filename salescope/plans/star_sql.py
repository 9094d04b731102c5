"""Plain SQL for the star schema's fact table and the product recommendations."""

from __future__ import annotations

from salescope.plans.sql_text import CLEAN_LINES, CURRENT_ORDERS

SALES_FACTS_SQL = f"""
WITH {CURRENT_ORDERS}, {CLEAN_LINES}
SELECT cl.order_id, cl.line_id, CAST(oc.order_date AS DATE) AS order_day, oc.customer_id, cl.product_id,
       CASE WHEN oc.territory_id IN (SELECT territory_id FROM territory) THEN oc.territory_id ELSE -1 END AS territory_id,
       oc.online_order, cl.order_qty, cl.unit_price * cl.order_qty AS gross, cl.line_total
FROM cl JOIN oc USING (order_id)
"""

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH {CURRENT_ORDERS}, {CLEAN_LINES},
bought AS (SELECT DISTINCT oc.customer_id, cl.product_id FROM cl JOIN oc USING (order_id)),
pairs AS (
  SELECT a.product_id AS has, b.product_id, count(*) AS together
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  WHERE b.product_id IN (
    SELECT product_id FROM product
    WHERE finished_goods AND (sell_end_date IS NULL OR sell_end_date > (SELECT max(order_date) FROM oc)))
  GROUP BY ALL
),
scores AS (
  SELECT m.customer_id, p.product_id, CAST(sum(p.together) AS BIGINT) AS score
  FROM bought m JOIN pairs p ON p.has = m.product_id
  WHERE (m.customer_id, p.product_id) NOT IN (SELECT (customer_id, product_id) FROM bought)
  GROUP BY ALL
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INT) AS rank, product_id, score
FROM scores
QUALIFY rank <= 5
"""

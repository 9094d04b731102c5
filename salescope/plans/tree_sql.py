"""Plain SQL for revenue over the product tree."""

from __future__ import annotations

from salescope.plans.sql_text import CLEAN_LINES, CURRENT_ORDERS

CATEGORY_TREE_REVENUE_SQL = f"""
WITH {CURRENT_ORDERS}, {CLEAN_LINES},
sub AS (
  SELECT s.subcategory_id, c.category_id, CASE WHEN c.category_id IS NULL THEN 1 ELSE 2 END AS depth
  FROM product_subcategory s LEFT JOIN product_category c USING (category_id)
),
place AS (
  SELECT product_id, 'all' AS node_type, 0 AS node_id, 0 AS depth FROM product
  UNION ALL SELECT product_id, 'category', category_id, 1 FROM product JOIN sub USING (subcategory_id) WHERE category_id IS NOT NULL
  UNION ALL SELECT product_id, 'subcategory', subcategory_id, depth FROM product JOIN sub USING (subcategory_id)
  UNION ALL SELECT product_id, 'product', product_id, coalesce(depth, 0) + 1 FROM product LEFT JOIN sub USING (subcategory_id)
)
SELECT CAST(year(oc.order_date) AS INT) AS year, node_type, node_id, depth, count(DISTINCT order_id) AS orders,
       sum(oc.total_due) AS revenue, sum(cl.line_total) AS line_revenue
FROM cl JOIN oc USING (order_id) JOIN place USING (product_id)
GROUP BY ALL
"""

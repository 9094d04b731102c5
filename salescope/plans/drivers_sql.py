"""Plain-SQL (DuckDB) statements of the revenue driver reports, used to cross-check them."""

from salescope.plans.sql_text import CLEAN_LINES, CURRENT_ORDERS, HIERARCHY, PURCHASES

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH {CURRENT_ORDERS}, {CLEAN_LINES}, {HIERARCHY},
s AS (SELECT CAST(year(o.order_date) AS INTEGER) AS year, l.product_id, SUM(l.order_qty) AS u, SUM(l.line_total) AS r
      FROM cl l JOIN oc o ON o.order_id = l.order_id GROUP BY 1, 2),
y AS (SELECT year, LAG(year) OVER (ORDER BY year) AS before FROM (SELECT DISTINCT year FROM s)),
now AS (SELECT s.* FROM s JOIN y ON y.year = s.year WHERE y.before IS NOT NULL),
old AS (SELECT y.year, s.product_id, s.u, s.r FROM s JOIN y ON y.before = s.year),
p AS (SELECT COALESCE(now.year, old.year) AS year, COALESCE(now.product_id, old.product_id) AS product_id,
             now.u, now.r, old.u AS u0, old.r AS r0,
             CAST(old.r * 10000 AS HUGEINT) * (now.u - old.u) AS top
      FROM now FULL JOIN old ON now.year = old.year AND now.product_id = old.product_id),
v AS (SELECT *, CAST(sign(top) * ((2 * abs(top) + u0) // (2 * u0)) AS DECIMAL(30,0)) * 0.0001 AS volume FROM p)
SELECT v.year, ph.category, ph.subcategory,
       CAST(COALESCE(SUM(r0), 0) AS DECIMAL(29,4)) AS prev_revenue, CAST(COALESCE(SUM(r), 0) AS DECIMAL(29,4)) AS revenue,
       CAST(COALESCE(SUM(r) FILTER (WHERE u0 IS NULL), 0) AS DECIMAL(38,4)) AS new_products,
       CAST(COALESCE(-SUM(r0) FILTER (WHERE u IS NULL), 0) AS DECIMAL(38,4)) AS dropped_products,
       CAST(COALESCE(SUM(volume), 0) AS DECIMAL(38,4)) AS volume_effect,
       CAST(COALESCE(SUM(r - r0 - volume), 0) AS DECIMAL(38,4)) AS price_effect
FROM v LEFT JOIN ph ON ph.product_id = v.product_id GROUP BY 1, 2, 3
"""

REVENUE_EXPENSE_BY_CATEGORY_SQL = f"""
WITH {CURRENT_ORDERS}, {CLEAN_LINES}, {HIERARCHY}, {PURCHASES},
pl AS (SELECT DISTINCT * FROM purchase_detail d
       WHERE purchase_id IN (SELECT purchase_id FROM purchase_header) AND product_id IN (SELECT product_id FROM product)
         AND order_qty > 0 AND received_qty IS NOT NULL),
orders AS (SELECT 'revenue' AS side, order_id AS id, order_date, total_due FROM oc
           UNION ALL SELECT 'expense', purchase_id, order_date, total_due FROM pc),
lines AS (SELECT 'revenue' AS side, order_id AS id, product_id, line_total FROM cl
          UNION ALL SELECT 'expense', purchase_id, product_id, line_total FROM pl),
worth AS (SELECT side, id, SUM(line_total) AS whole FROM lines GROUP BY 1, 2 HAVING SUM(line_total) <> 0),
parts AS (SELECT o.side, o.order_date, ph.category, ph.subcategory,
                 COALESCE(o.total_due, 0)::DOUBLE * COALESCE(l.line_total::DOUBLE / w.whole::DOUBLE, 1) AS amount
          FROM orders o LEFT JOIN worth w ON w.side = o.side AND w.id = o.id
          LEFT JOIN lines l ON l.side = w.side AND l.id = w.id LEFT JOIN ph ON ph.product_id = l.product_id)
SELECT CAST(year(order_date) AS INTEGER) AS year, category, subcategory,
       COALESCE(SUM(amount) FILTER (WHERE side = 'revenue'), 0) AS revenue,
       COALESCE(SUM(amount) FILTER (WHERE side = 'expense'), 0) AS expense
FROM parts GROUP BY 1, 2, 3
"""

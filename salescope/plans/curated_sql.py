"""Plain-SQL (DuckDB) statements of the curated tables, used to cross-check them."""

from salescope.plans.sql_text import CURRENT_ORDERS

ORDER_CURRENT_SQL = """
SELECT o.*, CAST(v.versions AS INTEGER) AS versions
FROM (SELECT * FROM order_header
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC) = 1) o
JOIN (SELECT order_id, COUNT(DISTINCT revision_number) AS versions FROM order_header GROUP BY order_id) v
  ON v.order_id = o.order_id
"""

_LINE_RULE = """CASE
    WHEN NOT EXISTS (SELECT 1 FROM order_header h WHERE h.order_id = d.order_id) THEN 'orphan_order'
    WHEN NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = d.product_id) THEN 'unknown_product'
    WHEN d.order_qty <= 0 THEN 'bad_quantity'
  END"""

ORDER_LINE_CLEAN_SQL = f"""
SELECT * EXCLUDE (rule) FROM (SELECT DISTINCT d.*, {_LINE_RULE} AS rule FROM order_detail d)
WHERE rule IS NULL
"""

ORDER_LINE_QUARANTINE_SQL = f"""
SELECT line_id, order_id, product_id, order_qty, rule
FROM (SELECT DISTINCT d.*, {_LINE_RULE} AS rule FROM order_detail d)
WHERE rule IS NOT NULL
"""

ORDER_REASON_CLEAN_SQL = """
SELECT DISTINCT r.order_id, r.reason_id, r.modified_at,
  EXISTS (SELECT 1 FROM order_header h WHERE h.order_id = r.order_id) AS known_order,
  EXISTS (SELECT 1 FROM sales_reason s WHERE s.reason_id = r.reason_id) AS known_reason
FROM order_reason r
"""

PURCHASE_CURRENT_SQL = "SELECT DISTINCT * FROM purchase_header"

PURCHASE_LINE_CLEAN_SQL = """
SELECT DISTINCT d.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM purchase_header h WHERE h.purchase_id = d.purchase_id) THEN 'orphan_purchase'
    WHEN NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = d.product_id) THEN 'unknown_product'
    WHEN d.order_qty <= 0 THEN 'bad_quantity'
    WHEN d.received_qty IS NULL THEN 'missing_receipt'
  END AS rule
FROM purchase_detail d
"""

PRODUCT_HIERARCHY_SQL = """
SELECT p.product_id, p.name AS product_name, p.subcategory_id, s.name AS subcategory,
       s.category_id, c.name AS category, p.finished_goods
FROM product p
LEFT JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
LEFT JOIN product_category c ON c.category_id = s.category_id
"""

COST_HISTORY_CLEAN_SQL = """
SELECT product_id, start_date,
       LEAD(start_date) OVER (PARTITION BY product_id ORDER BY start_date) AS valid_until, standard_cost
FROM (SELECT DISTINCT * FROM product_cost_history)
"""

COST_HISTORY_OVERLAPS_SQL = """
SELECT product_id, start_date, end_date, next_start, standard_cost FROM (
  SELECT *, LEAD(start_date) OVER (PARTITION BY product_id ORDER BY start_date) AS next_start
  FROM (SELECT DISTINCT * FROM product_cost_history))
WHERE next_start IS NOT NULL AND (end_date IS NULL OR end_date >= next_start)
"""

ORDER_HEADER_QUARANTINE_SQL = f"""
WITH {CURRENT_ORDERS}
SELECT order_id, revision_number, order_date, 'missing_total' AS rule FROM oc WHERE total_due IS NULL
UNION ALL
SELECT order_id, revision_number, order_date, 'unknown_territory' FROM oc
 WHERE territory_id IS NULL OR territory_id NOT IN (SELECT territory_id FROM territory)
UNION ALL
SELECT order_id, revision_number, order_date, 'total_mismatch' FROM oc
 WHERE total_due IS NOT NULL AND total_due <> subtotal + tax_amt + freight
UNION ALL
SELECT order_id, revision_number, order_date, 'bad_number' FROM oc
 WHERE order_number IS DISTINCT FROM ('SO' || CAST(order_id AS VARCHAR))
UNION ALL
SELECT order_id, revision_number, order_date, 'dates_out_of_order' FROM oc
 WHERE due_date < CAST(order_date AS DATE) OR (ship_date IS NOT NULL AND ship_date < CAST(order_date AS DATE))
"""

ORDER_HISTORY_VERSIONS_SQL = """
SELECT order_id, revision_number, modified_at AS valid_from,
       LEAD(modified_at) OVER w AS valid_to,
       LEAD(revision_number) OVER w IS NULL AS is_current,
       status, total_due, territory_id, ship_date
FROM (SELECT DISTINCT * FROM order_header)
WINDOW w AS (PARTITION BY order_id ORDER BY revision_number)
"""

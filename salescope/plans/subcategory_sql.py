"""Plain-SQL (DuckDB) statements of the product hierarchy reports, used to cross-check them."""

from salescope.plans.sql_text import CLEAN_LINES, CURRENT_ORDERS, HIERARCHY, growth_query

_YEAR = "CAST(year(o.order_date) AS INTEGER)"

SUBCATEGORY_REVENUE_GROWTH_SQL = growth_query(
    [CURRENT_ORDERS, CLEAN_LINES, HIERARCHY],
    f"""SELECT {_YEAR} AS year, h.subcategory, h.category, SUM(o.total_due) AS revenue
        FROM cl l JOIN ph h ON h.product_id = l.product_id JOIN oc o ON o.order_id = l.order_id
        WHERE h.subcategory IS NOT NULL GROUP BY 1, 2, 3""",
    ["year"], "revenue", "DECIMAL(29,4)", by=["subcategory", "category"])

FOCUS_REVENUE_GROWTH_SQL = (f"SELECT * FROM ({SUBCATEGORY_REVENUE_GROWTH_SQL}) "
                            "WHERE contains(lower(subcategory), 'bikes')")

OTHER_REVENUE_GROWTH_SQL = (f"SELECT * FROM ({SUBCATEGORY_REVENUE_GROWTH_SQL}) "
                            "WHERE NOT contains(lower(subcategory), 'bikes')")

SUBCATEGORY_REVENUE_PER_ORDER_SQL = growth_query(
    [CURRENT_ORDERS, CLEAN_LINES, HIERARCHY],
    f"""SELECT {_YEAR} AS year, x.subcategory, x.category, SUM(o.total_due) AS revenue
        FROM (SELECT DISTINCT l.order_id, h.subcategory, h.category
              FROM cl l JOIN ph h ON h.product_id = l.product_id WHERE h.subcategory IS NOT NULL) x
        JOIN oc o ON o.order_id = x.order_id GROUP BY 1, 2, 3""",
    ["year"], "revenue", "DECIMAL(29,4)", by=["subcategory", "category"])

CATEGORY_LINE_REVENUE_SQL = f"""
WITH {CURRENT_ORDERS}, {CLEAN_LINES}, {HIERARCHY}
SELECT {_YEAR} AS year, h.category, h.subcategory, COUNT(*) AS lines,
       CAST(SUM(l.order_qty) AS BIGINT) AS units, CAST(SUM(l.line_total) AS DECIMAL(29,4)) AS line_revenue
FROM cl l JOIN oc o ON o.order_id = l.order_id LEFT JOIN ph h ON h.product_id = l.product_id
GROUP BY 1, 2, 3
"""

DISCOUNT_COST_SQL = f"""
WITH {CURRENT_ORDERS}, {CLEAN_LINES}, {HIERARCHY}
SELECT {_YEAR} AS year, h.category,
       CAST(SUM(CAST(l.unit_price * l.order_qty AS DECIMAL(30,4))) AS DECIMAL(38,4)) AS gross,
       CAST(SUM(CAST(l.unit_price * l.order_qty AS DECIMAL(30,4)) * CAST(l.unit_price_discount AS DECIMAL(6,4)))
            AS DECIMAL(38,8)) AS discount,
       COUNT(*) FILTER (WHERE l.unit_price_discount > 0) AS discounted_lines
FROM cl l JOIN oc o ON o.order_id = l.order_id LEFT JOIN ph h ON h.product_id = l.product_id
GROUP BY 1, 2
"""

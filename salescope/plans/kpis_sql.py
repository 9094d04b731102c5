"""Plain-SQL (DuckDB) statements of the yearly KPI reports, used to cross-check them."""

from salescope.plans.sql_text import CLEAN_LINES, CURRENT_ORDERS, PURCHASES, growth_query, label, pct, thousandths

YEAR = "CAST(year(order_date) AS INTEGER)"

REVENUE_GROWTH_SQL = growth_query(
    [CURRENT_ORDERS], f"SELECT {YEAR} AS year, SUM(total_due) AS revenue FROM oc GROUP BY 1",
    ["year"], "revenue", "DECIMAL(29,4)")

EXPENSE_GROWTH_SQL = growth_query(
    [PURCHASES], f"SELECT {YEAR} AS year, SUM(total_due) AS expense FROM pc GROUP BY 1",
    ["year"], "expense", "DECIMAL(29,4)")

PROFIT_GROWTH_SQL = growth_query(
    [CURRENT_ORDERS, PURCHASES],
    f"""SELECT year, SUM(v) AS profit FROM (
          SELECT {YEAR} AS year, COALESCE(ROUND(SUM(total_due), 0), 0) AS v FROM oc GROUP BY 1
          UNION ALL
          SELECT {YEAR} AS year, -COALESCE(ROUND(SUM(total_due), 0), 0) AS v FROM pc GROUP BY 1)
        GROUP BY year""",
    ["year"], "profit", "DECIMAL(30,0)", prev="prev_profit", style="plain", scale=0, order_by="year")

TERRITORY_REVENUE_GROWTH_SQL = growth_query(
    [CURRENT_ORDERS],
    f"""SELECT y.year, t.name AS territory, t.country_code, t.territory_group, SUM(y.revenue) AS revenue
        FROM (SELECT {YEAR} AS year, territory_id, SUM(total_due) AS revenue FROM oc GROUP BY 1, 2) y
        LEFT JOIN territory t ON t.territory_id = y.territory_id
        GROUP BY 1, 2, 3, 4""",
    ["year"], "revenue", "DECIMAL(29,4)", by=["territory", "country_code", "territory_group"], style="whole",
    order_by="territory NULLS FIRST, country_code NULLS FIRST, territory_group NULLS FIRST, year")

QUANTITY_GROWTH_SQL = growth_query(
    [CURRENT_ORDERS, CLEAN_LINES],
    f"""SELECT CAST(year(o.order_date) AS INTEGER) AS year, SUM(l.order_qty) AS quantity
        FROM oc o LEFT JOIN cl l ON l.order_id = o.order_id GROUP BY 1""",
    ["year"], "quantity", "BIGINT", style="plain", scale=0, order_by="year")

_DAILY = f"""WITH {CURRENT_ORDERS}, {CLEAN_LINES},
daily AS (
  SELECT CAST(o.order_date AS DATE) AS day, SUM(l.order_qty) AS total
  FROM oc o LEFT JOIN cl l ON l.order_id = o.order_id GROUP BY 1)"""

WEEKDAY_WEEKEND_QUANTITY_SQL = f"""{_DAILY}
SELECT CAST(year(day) AS INTEGER) AS year,
  CAST(SUM(total) FILTER (WHERE isodow(day) <= 5) // NULLIF(COUNT(total) FILTER (WHERE isodow(day) <= 5), 0)
       AS BIGINT) AS avg_weekday,
  CAST(SUM(total) FILTER (WHERE isodow(day) >= 6) // NULLIF(COUNT(total) FILTER (WHERE isodow(day) >= 6), 0)
       AS BIGINT) AS avg_weekend
FROM daily GROUP BY 1 ORDER BY 1
"""

WEEKDAY_WEEKEND_QUANTITY_EXACT_SQL = f"""{_DAILY}
SELECT CAST(year(day) AS INTEGER) AS year,
  CAST(AVG(total) FILTER (WHERE isodow(day) <= 5) AS DOUBLE) AS avg_weekday,
  CAST(AVG(total) FILTER (WHERE isodow(day) >= 6) AS DOUBLE) AS avg_weekend
FROM daily GROUP BY 1 ORDER BY 1
"""

_T = thousandths("a.s", "b.s")
COST_VS_BUDGET_SQL = f"""
WITH a AS (SELECT SUM(line_total) AS s FROM (SELECT DISTINCT * FROM purchase_detail)),
     b AS (SELECT SUM(standard_cost) AS s FROM (SELECT DISTINCT * FROM product_cost_history))
SELECT CAST(a.s AS DECIMAL(29,4)) AS actual_cost, CAST(b.s AS DECIMAL(29,4)) AS budget_cost,
       {pct(_T)} AS growth_pct, {label("plain", _T)} AS growth_label
FROM a, b
"""

SALES_REASON_COUNTS_SQL = """
SELECT r.name AS reason, r.reason_type, COUNT(r.name) AS reason_count
FROM (SELECT DISTINCT order_id, reason_id FROM order_reason) l
LEFT JOIN sales_reason r ON r.reason_id = l.reason_id
GROUP BY 1, 2
ORDER BY 3
"""

MONTHLY_REVENUE_GROWTH_SQL = growth_query(
    [CURRENT_ORDERS],
    f"""SELECT {YEAR} AS year, CAST(month(order_date) AS INTEGER) AS month, SUM(total_due) AS revenue
        FROM oc GROUP BY 1, 2""",
    ["year", "month"], "revenue", "DECIMAL(29,4)", order_by="year, month")

REVENUE_BY_CHANNEL_GROWTH_SQL = growth_query(
    [CURRENT_ORDERS],
    f"""SELECT {YEAR} AS year, online_order, COUNT(*) AS orders, SUM(total_due) AS revenue
        FROM oc GROUP BY 1, 2""",
    ["year"], "revenue", "DECIMAL(29,4)", by=["online_order"], extra=["orders"])

SALESPERSON_REVENUE_GROWTH_SQL = growth_query(
    [CURRENT_ORDERS],
    f"""SELECT {YEAR} AS year, sales_person_id, COUNT(*) AS orders, SUM(total_due) AS revenue
        FROM oc WHERE sales_person_id IS NOT NULL GROUP BY 1, 2""",
    ["year"], "revenue", "DECIMAL(29,4)", by=["sales_person_id"], extra=["orders"], style=None)

SALESPERSON_QUOTA_ATTAINMENT_SQL = f"""WITH {CURRENT_ORDERS},
r AS (SELECT CAST({YEAR} AS INTEGER) AS year, sales_person_id, SUM(total_due) AS revenue
      FROM oc WHERE sales_person_id IS NOT NULL GROUP BY 1, 2),
q AS (SELECT DISTINCT year, sales_person_id, quota FROM sales_quota),
b AS (SELECT year, sales_person_id, CAST(COALESCE(revenue, 0) AS DECIMAL(29,4)) AS revenue, quota
      FROM r FULL JOIN q USING (year, sales_person_id))
SELECT year, sales_person_id, revenue, quota, CAST(revenue - quota AS DECIMAL(30,4)) AS gap,
       CAST(CASE WHEN quota <> 0 THEN
         sign(revenue) * ((CAST(abs(revenue) * 10000 AS HUGEINT) * 20000 + CAST(quota * 10000 AS HUGEINT))
                          // (2 * CAST(quota * 10000 AS HUGEINT))) / 100.0 END AS DECIMAL(22,2)) AS attainment_pct
FROM b"""

VENDOR_SPEND_GROWTH_SQL = growth_query(
    [PURCHASES],
    f"""SELECT {YEAR} AS year, vendor_id, COUNT(*) AS purchases, SUM(total_due) AS spend
        FROM pc GROUP BY 1, 2""",
    ["year"], "spend", "DECIMAL(29,4)", by=["vendor_id"], extra=["purchases"], style=None)

ORDER_STATUS_FUNNEL_SQL = f"""
WITH {CURRENT_ORDERS},
counts AS (SELECT {YEAR} AS year, status, COUNT(*) AS orders, SUM(total_due) AS revenue FROM oc GROUP BY 1, 2)
SELECT year, status,
  CASE status WHEN 1 THEN 'in process' WHEN 2 THEN 'approved' WHEN 3 THEN 'backordered'
              WHEN 4 THEN 'rejected' WHEN 5 THEN 'shipped' WHEN 6 THEN 'cancelled' END AS status_name,
  orders, CAST(revenue AS DECIMAL(29,4)) AS revenue,
  CAST(orders AS DOUBLE) / SUM(orders) OVER (PARTITION BY year) AS order_share
FROM counts
"""

SHIP_METHOD_FREIGHT_SQL = growth_query(
    [CURRENT_ORDERS],
    f"""SELECT {YEAR} AS year, ship_method_id, COUNT(*) AS orders, SUM(freight) AS freight,
               CAST(SUM(subtotal) AS DECIMAL(29,4)) AS subtotal,
               CAST(SUM(freight) AS DOUBLE) / CAST(NULLIF(SUM(subtotal), 0) AS DOUBLE) AS freight_share
        FROM oc GROUP BY 1, 2""",
    ["year"], "freight", "DECIMAL(29,4)", by=["ship_method_id"], extra=["orders", "subtotal", "freight_share"],
    style=None)

SPECIAL_OFFER_UPLIFT_SQL = growth_query(
    [CURRENT_ORDERS, CLEAN_LINES],
    """SELECT CAST(year(o.order_date) AS INTEGER) AS year, l.special_offer_id,
              COUNT(DISTINCT l.order_id) AS orders, COUNT(*) AS lines, CAST(SUM(l.order_qty) AS BIGINT) AS quantity,
              CAST(AVG(l.unit_price_discount) AS DOUBLE) AS avg_discount, SUM(l.line_total) AS revenue
       FROM cl l JOIN oc o ON o.order_id = l.order_id GROUP BY 1, 2""",
    ["year"], "revenue", "DECIMAL(29,4)", by=["special_offer_id"],
    extra=["orders", "lines", "quantity", "avg_discount"], style=None)

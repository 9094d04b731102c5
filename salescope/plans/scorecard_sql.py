"""Plain SQL for the scorecard over comparable days."""

from __future__ import annotations

from salescope.plans.sql_text import CLEAN_LINES, CURRENT_ORDERS, PURCHASES, pct, thousandths

COMPARABLE_DAYS_SCORECARD_SQL = f"""
WITH {CURRENT_ORDERS}, {CLEAN_LINES}, {PURCHASES},
period AS (
  SELECT CAST(unnest(generate_series(CAST(min(order_date) AS DATE), DATE '2014-06-30', INTERVAL 1 DAY)) AS DATE) AS day FROM oc
),
pairs AS (
  SELECT year(a.day) AS year, a.day, b.day AS prev_day
  FROM period a JOIN period b ON year(b.day) = year(a.day) - 1 AND month(b.day) = month(a.day) AND day(b.day) = day(a.day)
),
roles AS (SELECT year, day, 0 AS earlier FROM pairs UNION ALL SELECT year, prev_day, 1 FROM pairs),
sides AS (SELECT DISTINCT year, earlier FROM roles),
o AS (
  SELECT year, earlier, sum(total_due) AS revenue, count(*) AS orders, count(DISTINCT customer_id) AS customers
  FROM oc JOIN roles ON day = CAST(order_date AS DATE) GROUP BY ALL
),
u AS (
  SELECT year, earlier, sum(order_qty) AS units
  FROM cl JOIN oc USING (order_id) JOIN roles ON day = CAST(order_date AS DATE) GROUP BY ALL
),
e AS (SELECT year, earlier, sum(total_due) AS expense FROM pc JOIN roles ON day = CAST(order_date AS DATE) GROUP BY ALL),
w AS (
  SELECT year, earlier, coalesce(revenue, 0) AS revenue, coalesce(expense, 0) AS expense,
         coalesce(orders, 0) AS orders, coalesce(customers, 0) AS customers, coalesce(units, 0) AS units
  FROM sides LEFT JOIN o USING (year, earlier) LEFT JOIN u USING (year, earlier) LEFT JOIN e USING (year, earlier)
),
m AS (
  SELECT year, earlier, 'revenue' AS measure, CAST(revenue AS DECIMAL(30,4)) AS value FROM w
  UNION ALL SELECT year, earlier, 'expense', CAST(expense AS DECIMAL(30,4)) FROM w
  UNION ALL SELECT year, earlier, 'profit', CAST(round(revenue, 0) - round(expense, 0) AS DECIMAL(30,4)) FROM w
  UNION ALL SELECT year, earlier, 'orders', CAST(orders AS DECIMAL(30,4)) FROM w
  UNION ALL SELECT year, earlier, 'customers', CAST(customers AS DECIMAL(30,4)) FROM w
  UNION ALL SELECT year, earlier, 'units', CAST(units AS DECIMAL(30,4)) FROM w
),
v AS (
  SELECT a.year, a.measure, a.value, b.value AS prev_value
  FROM m a JOIN m b ON a.year = b.year AND a.measure = b.measure AND a.earlier = 0 AND b.earlier = 1
)
SELECT year, measure, CAST((SELECT count(*) FROM pairs p WHERE p.year = v.year) AS INT) AS days, value, prev_value,
       {pct(thousandths('value', 'prev_value'))} AS growth_pct
FROM v
"""

"""Plain-SQL (DuckDB) statements of the customer, product, purchasing and audit reports."""

from salescope.plans.sql_text import CLEAN_LINES, CURRENT_ORDERS, HIERARCHY, PURCHASES

_Y = "CAST(year(order_date) AS INTEGER)"
_CL = f"{CURRENT_ORDERS}, {CLEAN_LINES}"

DISTINCT_CUSTOMERS_YEARLY_SQL = f"""WITH {CURRENT_ORDERS}
SELECT {_Y} AS year, territory_id, false AS all_territories, COUNT(DISTINCT customer_id) AS customers,
       COUNT(*) AS orders FROM oc GROUP BY 1, 2
UNION ALL
SELECT {_Y}, CAST(NULL AS BIGINT), true, COUNT(DISTINCT customer_id), COUNT(*) FROM oc GROUP BY 1"""

CUSTOMER_SUMMARY_SQL = f"""WITH {CURRENT_ORDERS}
SELECT customer_id, MIN(order_date) AS first_order, MAX(order_date) AS last_order, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE NOT online_order) AS store_orders, COUNT(DISTINCT territory_id) AS territories,
       CAST(SUM(total_due) AS DECIMAL(29,4)) AS revenue
FROM oc GROUP BY 1"""

NEW_VS_RETURNING_CUSTOMERS_SQL = f"""WITH {CURRENT_ORDERS},
f AS (SELECT customer_id, MIN({_Y}) AS first_year FROM oc GROUP BY 1)
SELECT {_Y} AS year,
       COUNT(DISTINCT o.customer_id) FILTER (WHERE {_Y} = f.first_year) AS new_customers,
       COUNT(DISTINCT o.customer_id) FILTER (WHERE {_Y} > f.first_year) AS returning_customers,
       CAST(SUM(total_due) FILTER (WHERE {_Y} = f.first_year) AS DECIMAL(29,4)) AS new_revenue,
       CAST(SUM(total_due) FILTER (WHERE {_Y} > f.first_year) AS DECIMAL(29,4)) AS returning_revenue
FROM oc o JOIN f ON f.customer_id = o.customer_id GROUP BY 1"""

COHORT_RETENTION_SQL = f"""WITH {CURRENT_ORDERS},
q AS (SELECT DISTINCT customer_id, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter FROM oc),
c AS (SELECT customer_id, MIN(quarter) AS cohort FROM q GROUP BY 1),
a AS (SELECT c.cohort, CAST((year(q.quarter) * 4 + quarter(q.quarter)) - (year(c.cohort) * 4 + quarter(c.cohort))
                           AS INTEGER) AS quarter_offset, COUNT(*) AS active
      FROM q JOIN c USING (customer_id) GROUP BY 1, 2),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT a.cohort, a.quarter_offset, s.cohort_size, a.active, a.active / s.cohort_size AS retention
FROM a JOIN s USING (cohort)"""

CUSTOMER_ORDER_INTERVAL_SQL = f"""WITH {CURRENT_ORDERS},
g AS (SELECT customer_id, CAST(order_date AS DATE) - LAG(CAST(order_date AS DATE))
             OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM oc)
SELECT customer_id, COUNT(*) AS orders, AVG(gap) AS mean_gap_days, CAST(MAX(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY 1 HAVING COUNT(*) >= 2"""

TERRITORY_REVENUE_SHARE_SQL = f"""WITH {CURRENT_ORDERS},
r AS (SELECT {_Y} AS year, territory_id, SUM(total_due) AS revenue FROM oc GROUP BY 1, 2)
SELECT r.year, r.territory_id, t.name AS territory, CAST(r.revenue AS DECIMAL(29,4)) AS revenue,
       CAST(r.revenue AS DOUBLE) / CAST(NULLIF(SUM(r.revenue) OVER (PARTITION BY r.year), 0) AS DOUBLE) AS share
FROM r LEFT JOIN territory t ON t.territory_id = r.territory_id"""

AVERAGE_ORDER_VALUE_GROWTH_SQL = f"""WITH {CURRENT_ORDERS},
y AS (SELECT {_Y} AS year, COUNT(*) AS orders, CAST(AVG(total_due) AS DOUBLE) AS avg_order_value
      FROM oc WHERE total_due IS NOT NULL GROUP BY 1),
l AS (SELECT *, LAG(avg_order_value) OVER (ORDER BY year) AS prev_avg_order_value FROM y)
SELECT year, orders, avg_order_value, prev_avg_order_value,
       (avg_order_value - prev_avg_order_value) / NULLIF(prev_avg_order_value, 0) * 100 AS growth_pct
FROM l"""

WEEKDAY_REVENUE_PROFILE_SQL = f"""WITH {CURRENT_ORDERS}
SELECT {_Y} AS year, CAST(dayofweek(CAST(order_date AS DATE)) + 1 AS INTEGER) AS day_of_week,
       CAST(SUM(total_due) AS DECIMAL(29,4)) AS revenue, COUNT(DISTINCT CAST(order_date AS DATE)) AS order_dates,
       CAST(SUM(total_due) AS DOUBLE) / COUNT(DISTINCT CAST(order_date AS DATE)) AS avg_per_date
FROM oc GROUP BY 1, 2"""

DAILY_REVENUE_ROLLING_28D_SQL = f"""WITH {CURRENT_ORDERS},
d AS (SELECT CAST(order_date AS DATE) AS order_day, COUNT(*) AS orders, COALESCE(SUM(total_due), 0) AS revenue
      FROM oc GROUP BY 1)
SELECT a.order_day, a.orders, CAST(a.revenue AS DECIMAL(29,4)) AS revenue,
       CAST((SELECT SUM(b.revenue) FROM d b WHERE b.order_day BETWEEN a.order_day - 27 AND a.order_day)
            AS DECIMAL(29,4)) AS rolling_28d
FROM d a"""

DAILY_REVENUE_ANOMALIES_SQL = f"""WITH {CURRENT_ORDERS},
d AS (SELECT CAST(order_date AS DATE) AS order_day, COALESCE(SUM(total_due), 0) AS revenue FROM oc GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(MIN(order_day), MAX(order_day), INTERVAL 1 DAY)) AS DATE) AS order_day
        FROM d),
s AS (SELECT cal.order_day, CAST(COALESCE(d.revenue, 0) AS DOUBLE) AS revenue FROM cal LEFT JOIN d USING (order_day)),
w AS (SELECT *, AVG(revenue) OVER p AS mean_28d, STDDEV_POP(revenue) OVER p AS stddev_28d, COUNT(*) OVER p AS n
      FROM s WINDOW p AS (ORDER BY order_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT order_day, revenue, mean_28d, stddev_28d, (revenue - mean_28d) / stddev_28d AS z
FROM w WHERE n = 28 AND stddev_28d > 0 AND abs((revenue - mean_28d) / stddev_28d) > 3"""

_LINES_YEAR = f"""ly AS (SELECT l.*, o.order_date, {_Y.replace('order_date', 'o.order_date')} AS year
                      FROM cl l JOIN oc o ON o.order_id = l.order_id)"""

PRODUCT_REVENUE_TOP10_SQL = f"""WITH {_CL}, {_LINES_YEAR},
p AS (SELECT year, product_id, CAST(SUM(order_qty) AS BIGINT) AS units,
             CAST(SUM(line_total) AS DECIMAL(29,4)) AS line_revenue FROM ly GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY line_revenue DESC) AS INTEGER) AS rank FROM p)
SELECT r.year, r.rank, r.product_id, pr.name AS product_name, r.units, r.line_revenue
FROM r LEFT JOIN product pr ON pr.product_id = r.product_id WHERE r.rank <= 10"""

PRODUCT_REVENUE_PARETO_SQL = f"""WITH {_CL}, {_LINES_YEAR},
p AS (SELECT product_id, CAST(SUM(line_total) AS DECIMAL(29,4)) AS line_revenue FROM ly GROUP BY 1),
c AS (SELECT *, CAST(SUM(line_revenue) OVER (ORDER BY line_revenue DESC, product_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
                / CAST(NULLIF(SUM(line_revenue) OVER (), 0) AS DOUBLE) AS cumulative_share FROM p)
SELECT product_id, line_revenue, cumulative_share,
       CASE WHEN cumulative_share <= 0.8 THEN 'A' WHEN cumulative_share <= 0.95 THEN 'B' ELSE 'C' END AS abc
FROM c"""

_PERIODS = """cp AS (SELECT product_id, start_date,
                      LEAD(start_date) OVER (PARTITION BY product_id ORDER BY start_date) AS valid_until, standard_cost
               FROM (SELECT DISTINCT * FROM product_cost_history))"""

GROSS_MARGIN_BY_SUBCATEGORY_SQL = f"""WITH {_CL}, {HIERARCHY}, {_LINES_YEAR}, {_PERIODS},
costed AS (
  SELECT ly.year, ly.line_total, ly.order_qty, h.category, h.subcategory,
         COALESCE(cp.standard_cost, pr.standard_cost) AS unit_cost
  FROM ly
  LEFT JOIN cp ON cp.product_id = ly.product_id AND cp.start_date <= ly.order_date
              AND (cp.valid_until IS NULL OR ly.order_date < cp.valid_until)
  LEFT JOIN ph h ON h.product_id = ly.product_id
  LEFT JOIN product pr ON pr.product_id = ly.product_id),
g AS (SELECT year, category, subcategory, CAST(SUM(line_total) AS DECIMAL(29,4)) AS revenue,
             CAST(SUM(order_qty * unit_cost) AS DECIMAL(38,4)) AS cost FROM costed GROUP BY 1, 2, 3)
SELECT year, category, subcategory, revenue, cost, CAST(revenue - cost AS DECIMAL(38,4)) AS margin,
       CASE WHEN revenue <> 0 THEN CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS margin_pct
FROM g"""

PRODUCT_SALES_LIFECYCLE_SQL = f"""WITH {_CL}, {_LINES_YEAR}
SELECT p.product_id, p.sell_start_date, p.sell_end_date, MIN(ly.order_date) AS first_sale,
       MAX(ly.order_date) AS last_sale, CAST(COALESCE(SUM(ly.order_qty), 0) AS BIGINT) AS units,
       COUNT(ly.order_date) FILTER (WHERE ly.order_date < p.sell_start_date
             OR (p.sell_end_date IS NOT NULL AND ly.order_date > p.sell_end_date)) AS lines_outside_window
FROM product p LEFT JOIN ly ON ly.product_id = p.product_id
GROUP BY 1, 2, 3"""

PURCHASE_PRICE_VARIANCE_SQL = f"""WITH {PURCHASES}, {_PERIODS},
pl AS (SELECT DISTINCT d.* FROM purchase_detail d
       WHERE d.purchase_id IN (SELECT purchase_id FROM purchase_header)
         AND d.product_id IN (SELECT product_id FROM product)
         AND d.order_qty > 0 AND d.received_qty IS NOT NULL),
costed AS (
  SELECT CAST(year(pc.order_date) AS INTEGER) AS year, pl.product_id, pl.order_qty, pl.line_total,
         COALESCE(cp.standard_cost, pr.standard_cost) AS unit_cost
  FROM pl JOIN pc ON pc.purchase_id = pl.purchase_id
  LEFT JOIN cp ON cp.product_id = pl.product_id AND cp.start_date <= pc.order_date
              AND (cp.valid_until IS NULL OR pc.order_date < cp.valid_until)
  LEFT JOIN product pr ON pr.product_id = pl.product_id),
g AS (SELECT year, product_id, CAST(SUM(order_qty) AS BIGINT) AS units,
             CAST(SUM(line_total) AS DECIMAL(29,4)) AS actual,
             CAST(SUM(order_qty * unit_cost) AS DECIMAL(38,4)) AS standard FROM costed GROUP BY 1, 2)
SELECT year, product_id, units, actual, standard, CAST(actual - standard AS DECIMAL(38,4)) AS variance,
       CASE WHEN standard <> 0 THEN CAST(actual - standard AS DOUBLE) / CAST(standard AS DOUBLE) * 100 END
         AS variance_pct
FROM g"""

PURCHASE_REJECTION_RATE_SQL = f"""WITH {PURCHASES},
pl AS (SELECT DISTINCT * FROM purchase_detail WHERE received_qty IS NOT NULL)
SELECT CAST(year(pc.order_date) AS INTEGER) AS year, pc.vendor_id,
       CAST(SUM(pl.received_qty) AS DECIMAL(28,2)) AS received, CAST(SUM(pl.rejected_qty) AS DECIMAL(28,2)) AS rejected,
       CASE WHEN SUM(pl.received_qty) <> 0 THEN CAST(SUM(pl.rejected_qty) AS DOUBLE)
                                                / CAST(SUM(pl.received_qty) AS DOUBLE) END AS rejection_rate
FROM pl JOIN pc ON pc.purchase_id = pl.purchase_id GROUP BY 1, 2"""

ORDER_SUBTOTAL_RECONCILIATION_SQL = f"""WITH {_CL},
s AS (SELECT o.order_id, o.revision_number, o.subtotal,
             CAST(COALESCE(SUM(l.line_total), 0) AS DECIMAL(29,4)) AS line_sum, COUNT(l.line_id) AS line_count
      FROM oc o LEFT JOIN cl l ON l.order_id = o.order_id GROUP BY 1, 2, 3)
SELECT order_id, revision_number, subtotal, line_sum, CAST(subtotal - line_sum AS DECIMAL(30,4)) AS difference,
       line_count
FROM s WHERE subtotal <> line_sum"""

ORDER_VERSION_AUDIT_SQL = """WITH
lowest AS (SELECT order_id, MIN(revision_number) AS low FROM order_header GROUP BY 1),
v AS (SELECT DISTINCT CAST(h.modified_at AS DATE) AS day, h.order_id, h.revision_number,
             h.revision_number = l.low AS first
      FROM order_header h JOIN lowest l USING (order_id))
SELECT d.modified_day, d.row_count, d.versions, d.row_count - d.versions AS repeat_rows,
       f.first_versions, f.revisions, d.late_rows
FROM (
  SELECT CAST(modified_at AS DATE) AS modified_day, COUNT(*) AS row_count,
         COUNT(DISTINCT (order_id, revision_number)) AS versions,
         COUNT(*) FILTER (WHERE modified_at > order_date + INTERVAL 30 DAY) AS late_rows
  FROM order_header GROUP BY 1) d
JOIN (SELECT day, COUNT(*) FILTER (WHERE first) AS first_versions, COUNT(*) FILTER (WHERE NOT first) AS revisions
      FROM v GROUP BY 1) f ON f.day = d.modified_day"""

LATE_ARRIVAL_RESTATEMENT_SQL = """WITH
cuts AS (SELECT CAST(last_day(m) AS DATE) AS cutoff
         FROM (SELECT unnest(generate_series(DATE '2011-06-01',
                                             CAST(date_trunc('month', MAX(modified_at)) AS DATE),
                                             INTERVAL 1 MONTH)) AS m FROM order_header)),
known AS (
  SELECT c.cutoff, h.*
  FROM cuts c JOIN order_header h ON CAST(h.modified_at AS DATE) <= c.cutoff
  QUALIFY row_number() OVER (PARTITION BY c.cutoff, h.order_id ORDER BY h.revision_number DESC) = 1)
SELECT cutoff, CAST(year(order_date) AS INTEGER) AS year, COUNT(*) AS orders,
       CAST(SUM(total_due) AS DECIMAL(29,4)) AS revenue
FROM known GROUP BY 1, 2"""

ORDER_LEAD_TIME_SQL = f"""WITH {CURRENT_ORDERS}
SELECT {_Y} AS year, territory_id, COUNT(*) AS shipped,
       AVG(ship_date - CAST(order_date AS DATE)) AS mean_lead_days,
       CAST(MAX(ship_date - CAST(order_date AS DATE)) AS INTEGER) AS max_lead_days,
       COUNT(*) FILTER (WHERE ship_date > due_date) AS late,
       COUNT(*) FILTER (WHERE ship_date > due_date) / COUNT(*) AS late_rate
FROM oc WHERE ship_date IS NOT NULL GROUP BY 1, 2"""

REASON_REVENUE_SQL = f"""WITH {CURRENT_ORDERS},
x AS (SELECT DISTINCT o.order_id, o.total_due, r.name AS reason, r.reason_type
      FROM (SELECT DISTINCT order_id, reason_id FROM order_reason) l
      JOIN oc o ON o.order_id = l.order_id
      LEFT JOIN sales_reason r ON r.reason_id = l.reason_id)
SELECT reason, reason_type, COUNT(*) AS orders, CAST(SUM(total_due) AS DECIMAL(29,4)) AS revenue
FROM x GROUP BY 1, 2"""

REASON_PAIR_COUNTS_SQL = """WITH
l AS (SELECT DISTINCT r.order_id, r.reason_id FROM order_reason r JOIN sales_reason s USING (reason_id))
SELECT a.reason_id AS reason_id_a, sa.name AS reason_a, b.reason_id AS reason_id_b, sb.name AS reason_b,
       COUNT(*) AS orders
FROM l a JOIN l b ON a.order_id = b.order_id AND a.reason_id < b.reason_id
JOIN sales_reason sa ON sa.reason_id = a.reason_id
JOIN sales_reason sb ON sb.reason_id = b.reason_id
GROUP BY 1, 2, 3, 4"""

BASKET_PAIR_AFFINITY_SQL = f"""WITH {_CL},
b AS (SELECT DISTINCT l.order_id, l.product_id FROM cl l JOIN oc o ON o.order_id = l.order_id),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
s AS (SELECT product_id, COUNT(*) AS f FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS pair_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2
      HAVING COUNT(*) >= 20)
SELECT p.product_a, p.product_b, p.pair_orders, p.pair_orders / n.n AS support,
       p.pair_orders / sa.f AS confidence_ab, p.pair_orders / sb.f AS confidence_ba,
       p.pair_orders * n.n / (sa.f * sb.f) AS lift
FROM p, n, s sa, s sb WHERE sa.product_id = p.product_a AND sb.product_id = p.product_b"""

DAILY_REVENUE_SQL = f"""WITH {CURRENT_ORDERS}
SELECT CAST(order_date AS DATE) AS order_day, COUNT(*) AS orders, CAST(SUM(total_due) AS DECIMAL(29,4)) AS revenue
FROM oc GROUP BY 1"""

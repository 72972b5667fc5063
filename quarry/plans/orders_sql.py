"""The order reports written as plain SQL (DuckDB dialect)."""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines),
n AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY product_id),
p AS (SELECT x.product_id, y.product_id AS companion_id, COUNT(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL)
SELECT product_id, CAST(r AS INTEGER) AS rank, companion_id, orders_together,
       orders_together / orders AS share
FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                                   ORDER BY orders_together DESC, companion_id) AS r FROM p)
JOIN n USING (product_id) WHERE r <= 3
"""

SHIPPED_UNPAID_SQL = """
WITH s AS (SELECT order_id, MIN(shipping_date) AS first_shipped FROM shipments
           WHERE shipping_date IS NOT NULL GROUP BY order_id),
a AS (SELECT order_id, SUM(quantity * price_per_unit) AS amount
      FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id)
SELECT h.order_id, h.customer_id, s.first_shipped,
       (SELECT COUNT(*) FROM payments p
        WHERE p.order_id = h.order_id AND lower(trim(payment_status)) = 'failed') AS failed_payments,
       a.amount
FROM order_headers h JOIN s USING (order_id) LEFT JOIN a USING (order_id)
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = h.order_id
                  AND lower(trim(payment_status)) IN ('success', 'refunded'))
"""

TREND_FILLED_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(DATE '2025-04-01', DATE '2026-03-01',
                                              INTERVAL 1 MONTH)) AS DATE) AS month),
s AS (SELECT date_trunc('month', order_date) AS month, SUM(quantity * price_per_unit) AS sold
      FROM (SELECT DISTINCT * FROM order_lines) JOIN order_headers USING (order_id) GROUP BY 1),
r AS (SELECT m.month, COALESCE(sold, 0) AS revenue FROM m LEFT JOIN s ON s.month = m.month)
SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev_revenue,
       revenue - lag(revenue) OVER (ORDER BY month) AS change
FROM r
"""

SELLER_SCORECARD_SQL = """
WITH o AS (
  SELECT h.seller_id, h.order_id, COUNT(s.order_id) > 0 AS shipped,
         COALESCE(bool_or(s.shipping_date - h.order_date > 7), FALSE) AS late,
         COALESCE(bool_or(lower(trim(s.delivery_status)) = 'returned'), FALSE) AS returned
  FROM order_headers h LEFT JOIN shipments s
    ON s.order_id = h.order_id AND s.shipping_date IS NOT NULL GROUP BY ALL),
c AS (SELECT seller_id, COUNT(*) AS orders, COUNT(*) FILTER (WHERE shipped) AS shipped,
             COUNT(*) FILTER (WHERE late) AS late, COUNT(*) FILTER (WHERE returned) AS returned
      FROM o GROUP BY seller_id)
SELECT seller_id, seller_name, COALESCE(orders, 0) AS orders, COALESCE(shipped, 0) AS shipped,
       COALESCE(late, 0) AS late, COALESCE(returned, 0) AS returned,
       CASE WHEN shipped > 0 THEN late / shipped END AS late_share,
       CASE WHEN shipped > 0 THEN returned / shipped END AS returned_share
FROM sellers LEFT JOIN c USING (seller_id)
"""

COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM order_headers WHERE order_date < DATE '2026-01-01'
           AND customer_id IN (SELECT customer_id FROM shoppers)),
f AS (SELECT customer_id, MIN(month) AS cohort_month FROM a GROUP BY customer_id),
z AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY cohort_month),
g AS (SELECT *, CAST(unnest(generate_series(0, date_diff('month', cohort_month, DATE '2025-12-01')))
                     AS INTEGER) AS months_later FROM z),
n AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_later, COUNT(*) AS active
      FROM a JOIN f USING (customer_id) GROUP BY ALL)
SELECT cohort_month, months_later, cohort_size, COALESCE(active, 0) AS active,
       COALESCE(active, 0) / cohort_size AS share
FROM g LEFT JOIN n USING (cohort_month, months_later)
"""

"""The sales reports written as plain SQL over the raw tables.

Each constant states what one report returns, independently of the Spark
plan; tests run it in DuckDB over the same Parquet files and compare.
"""

LINES_CTE = """
WITH lines AS (
  SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.price_per_unit,
         CAST(l.quantity * l.price_per_unit AS DECIMAL(38,2)) AS total_sales,
         h.order_date, h.customer_id, h.seller_id, h.order_status
  FROM (SELECT DISTINCT * FROM order_lines) l
  JOIN order_headers h ON h.order_id = l.order_id
)
"""

SALES_LINES_SQL = LINES_CTE + "SELECT * FROM lines"

TOP_PRODUCTS_SQL = LINES_CTE + """
SELECT p.product_id, p.product_name,
       CAST(SUM(total_sales) AS DECIMAL(38,2)) AS revenue,
       COUNT(*) AS line_count, COUNT(DISTINCT order_id) AS order_count
FROM lines JOIN product_catalog p USING (product_id)
GROUP BY p.product_id, p.product_name
ORDER BY revenue DESC NULLS LAST, p.product_id
LIMIT 10
"""

CATEGORY_CONTRIBUTION_SQL = LINES_CTE + """
SELECT c.category_id, c.category_name,
       CAST(SUM(total_sales) AS DECIMAL(38,2)) AS revenue,
       100.0 * CAST(SUM(total_sales) AS DOUBLE)
         / (SELECT CAST(SUM(total_sales) AS DOUBLE) FROM lines) AS pct
FROM lines JOIN product_catalog p USING (product_id)
JOIN shop_categories c ON c.category_id = p.category_id
GROUP BY c.category_id, c.category_name
"""

NEVER_ORDERED_SQL = """
SELECT customer_id, first_name, last_name FROM shoppers s
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.customer_id = s.customer_id)
"""

MONTHLY_TREND_SQL = LINES_CTE + """
, monthly AS (
  SELECT date_trunc('month', order_date)::DATE AS month,
         CAST(SUM(total_sales) AS DECIMAL(38,2)) AS revenue
  FROM lines
  WHERE order_date >= DATE '2025-01-01' AND order_date < DATE '2026-01-01'
  GROUP BY 1
)
SELECT month, revenue, LAG(revenue) OVER (ORDER BY month) AS prev_revenue,
       CAST(revenue - LAG(revenue) OVER (ORDER BY month) AS DECIMAL(38,2)) AS change
FROM monthly
"""

BEST_CATEGORY_BY_STATE_SQL = LINES_CTE + """
, per_state AS (
  SELECT s.state, c.category_id, c.category_name,
         CAST(SUM(total_sales) AS DECIMAL(38,2)) AS revenue
  FROM lines JOIN shoppers s USING (customer_id)
  JOIN product_catalog p USING (product_id)
  JOIN shop_categories c ON c.category_id = p.category_id
  GROUP BY s.state, c.category_id, c.category_name
)
SELECT state, category_id, category_name, revenue FROM (
  SELECT *, MAX(revenue) OVER (PARTITION BY state) AS best FROM per_state)
WHERE revenue = best
"""

LIFETIME_SPEND_SQL = LINES_CTE + """
SELECT s.customer_id, s.first_name, s.last_name,
       CAST(SUM(total_sales) AS DECIMAL(38,2)) AS lifetime_spend
FROM lines JOIN shoppers s USING (customer_id)
GROUP BY s.customer_id, s.first_name, s.last_name
"""

SHIPPING_DELAYS_SQL = """
SELECT sh.shipping_id, sh.order_id, h.customer_id, s.first_name, s.last_name,
       h.order_date, sh.shipping_date,
       CAST(sh.shipping_date - h.order_date AS INTEGER) AS delay_days
FROM shipments sh JOIN order_headers h ON h.order_id = sh.order_id
LEFT JOIN shoppers s ON s.customer_id = h.customer_id
WHERE sh.shipping_date - h.order_date > 7
"""

PAYMENT_RATES_SQL = """
SELECT p.payment_status, COUNT(*) AS payment_count,
       100.0 * COUNT(*) / (SELECT COUNT(*) FROM payments) AS pct
FROM payments p JOIN order_headers h ON h.order_id = p.order_id
GROUP BY p.payment_status
"""

TOP_SELLERS_SQL = LINES_CTE + """
SELECT se.seller_id, se.seller_name,
       CAST(SUM(total_sales) AS DECIMAL(38,2)) AS revenue,
       COUNT(*) AS line_count, COUNT(DISTINCT order_id) AS order_count
FROM lines JOIN sellers se USING (seller_id)
GROUP BY se.seller_id, se.seller_name
ORDER BY revenue DESC NULLS LAST, se.seller_id
LIMIT 10
"""

PROFIT_MARGIN_SQL = LINES_CTE + """
, per_product AS (
  SELECT p.product_id, p.product_name,
         CAST(SUM(total_sales) AS DECIMAL(38,2)) AS revenue,
         CAST(SUM(CASE WHEN total_sales IS NOT NULL AND p.cogs IS NOT NULL
                       THEN total_sales - p.cogs * quantity END) AS DECIMAL(38,2)) AS profit
  FROM lines JOIN product_catalog p USING (product_id)
  GROUP BY p.product_id, p.product_name
)
SELECT product_id, product_name, revenue, profit,
       CASE WHEN revenue = 0 THEN NULL
            ELSE 100.0 * CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct
FROM per_product
"""

INACTIVE_SELLERS_SQL = LINES_CTE + """
SELECT se.seller_id, se.seller_name, MAX(order_date) AS last_sale_date,
       CAST(MAX(total_sales) AS DECIMAL(38,2)) AS max_line_amount
FROM lines JOIN sellers se USING (seller_id)
WHERE se.seller_id NOT IN (SELECT seller_id FROM order_headers
                           WHERE order_date >= DATE '2025-07-01' AND seller_id IS NOT NULL)
GROUP BY se.seller_id, se.seller_name
"""

TOP_CUSTOMERS_BY_STATE_SQL = LINES_CTE + """
, per_customer AS (
  SELECT s.state, s.customer_id, s.first_name, s.last_name, COUNT(*) AS line_count,
         CAST(SUM(total_sales) AS DECIMAL(38,2)) AS revenue
  FROM lines JOIN shoppers s USING (customer_id)
  GROUP BY s.state, s.customer_id, s.first_name, s.last_name
)
SELECT * FROM (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY state ORDER BY line_count DESC) AS INTEGER)
         AS rank
  FROM per_customer)
WHERE rank <= 5
"""

RETURNING_RATE_SQL = """
WITH per_customer AS (
  SELECT h.customer_id, COUNT(DISTINCT h.order_id) AS n
  FROM order_headers h JOIN shoppers s ON s.customer_id = h.customer_id
  GROUP BY h.customer_id
)
SELECT COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n > 1) AS returning,
       100.0 * COUNT(*) FILTER (WHERE n > 1) / COUNT(*) AS pct
FROM per_customer
"""

CHURN_RATE_SQL = """
WITH last AS (SELECT customer_id, MAX(order_date) AS last FROM order_headers GROUP BY 1)
SELECT COUNT(*) AS registered,
       COUNT(*) FILTER (WHERE last < DATE '2025-07-01') AS churned,
       100.0 * COUNT(*) FILTER (WHERE last < DATE '2025-07-01') / COUNT(*) AS pct
FROM shoppers s LEFT JOIN last USING (customer_id)
"""

ORDERS_ABOVE_MEAN_SQL = LINES_CTE + """
, totals AS (
  SELECT order_id, CAST(SUM(total_sales) AS DECIMAL(38,2)) AS order_total
  FROM lines GROUP BY order_id HAVING SUM(total_sales) IS NOT NULL
)
SELECT * FROM totals WHERE order_total > (SELECT AVG(order_total) FROM totals)
"""

"""Marketplace and customer-table jobs written as plain SQL (DuckDB dialect)."""

KEY_AUDIT_SQL = """
WITH nulls AS (
  SELECT 'shop_categories' t, 'category_id' c, 'null' k, COUNT(*) FILTER (WHERE category_id IS NULL) n FROM shop_categories
  UNION ALL SELECT 'sellers', 'seller_id', 'null', COUNT(*) FILTER (WHERE seller_id IS NULL) FROM sellers
  UNION ALL SELECT 'product_catalog', 'product_id', 'null', COUNT(*) FILTER (WHERE product_id IS NULL) FROM product_catalog
  UNION ALL SELECT 'product_catalog', 'category_id', 'null', COUNT(*) FILTER (WHERE category_id IS NULL) FROM product_catalog
  UNION ALL SELECT 'shoppers', 'customer_id', 'null', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM shoppers
  UNION ALL SELECT 'order_headers', 'order_id', 'null', COUNT(*) FILTER (WHERE order_id IS NULL) FROM order_headers
  UNION ALL SELECT 'order_headers', 'customer_id', 'null', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM order_headers
  UNION ALL SELECT 'order_headers', 'seller_id', 'null', COUNT(*) FILTER (WHERE seller_id IS NULL) FROM order_headers
  UNION ALL SELECT 'order_lines', 'order_item_id', 'null', COUNT(*) FILTER (WHERE order_item_id IS NULL) FROM order_lines
  UNION ALL SELECT 'order_lines', 'order_id', 'null', COUNT(*) FILTER (WHERE order_id IS NULL) FROM order_lines
  UNION ALL SELECT 'order_lines', 'product_id', 'null', COUNT(*) FILTER (WHERE product_id IS NULL) FROM order_lines
  UNION ALL SELECT 'payments', 'payment_id', 'null', COUNT(*) FILTER (WHERE payment_id IS NULL) FROM payments
  UNION ALL SELECT 'payments', 'order_id', 'null', COUNT(*) FILTER (WHERE order_id IS NULL) FROM payments
  UNION ALL SELECT 'shipments', 'shipping_id', 'null', COUNT(*) FILTER (WHERE shipping_id IS NULL) FROM shipments
  UNION ALL SELECT 'shipments', 'order_id', 'null', COUNT(*) FILTER (WHERE order_id IS NULL) FROM shipments
), dups AS (
  SELECT 'shop_categories' t, 'category_id' c, 'duplicate' k,
         (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM shop_categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING COUNT(*) > 1)) n
  UNION ALL SELECT 'sellers', 'seller_id', 'duplicate', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING COUNT(*) > 1))
  UNION ALL SELECT 'product_catalog', 'product_id', 'duplicate', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM product_catalog WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1))
  UNION ALL SELECT 'shoppers', 'customer_id', 'duplicate', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM shoppers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1))
  UNION ALL SELECT 'order_headers', 'order_id', 'duplicate', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM order_headers WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1))
  UNION ALL SELECT 'order_lines', 'order_item_id', 'duplicate', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM order_lines WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING COUNT(*) > 1))
  UNION ALL SELECT 'payments', 'payment_id', 'duplicate', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING COUNT(*) > 1))
  UNION ALL SELECT 'shipments', 'shipping_id', 'duplicate', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM shipments WHERE shipping_id IS NOT NULL GROUP BY shipping_id HAVING COUNT(*) > 1))
), orphans AS (
  SELECT 'product_catalog' t, 'category_id' c, 'orphan' k, COUNT(*) n FROM product_catalog x WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM shop_categories WHERE category_id IS NOT NULL)
  UNION ALL SELECT 'order_headers', 'customer_id', 'orphan', COUNT(*) FROM order_headers WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'order_headers', 'seller_id', 'orphan', COUNT(*) FROM order_headers WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)
  UNION ALL SELECT 'order_lines', 'order_id', 'orphan', COUNT(*) FROM order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'order_lines', 'product_id', 'orphan', COUNT(*) FROM order_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'payments', 'order_id', 'orphan', COUNT(*) FROM payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'shipments', 'order_id', 'orphan', COUNT(*) FROM shipments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
)
SELECT t AS table_name, c AS column_name, k AS "check", CAST(n AS BIGINT) AS bad_rows
FROM (SELECT * FROM nulls UNION ALL SELECT * FROM dups UNION ALL SELECT * FROM orphans)
"""

ORDER_CALENDAR_SQL = """
SELECT order_id, order_date,
       CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(dayofweek(order_date) + 1 AS INTEGER) AS weekday,
       CAST(date_trunc('quarter', order_date) AS DATE) AS quarter_start,
       CAST(date_trunc('quarter', order_date)::DATE
            - (date_trunc('quarter', order_date) - INTERVAL 3 MONTH)::DATE AS INTEGER)
         AS prev_quarter_days,
       make_date(CAST(year(order_date) - CASE WHEN month(order_date) < 4 THEN 1 ELSE 0 END
                      AS INTEGER), 4, 1) AS fiscal_year_start,
       CAST(last_day(order_date) - CAST((dayofweek(last_day(order_date)) + 1) % 7 AS INTEGER)
            AS DATE) AS last_saturday
FROM order_headers WHERE order_date IS NOT NULL
"""

SHOPPER_LABELS_SQL = """
SELECT customer_id, trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS full_name,
       upper(substr(trim(first_name, ' '), 1, 1)) AS initial,
       lower(substr(first_name, 1, 1)) || lower(trim(last_name, ' ')) AS handle,
       lpad(CAST(customer_id AS VARCHAR), 15, '0') AS padded_id
FROM shoppers
"""

SHOPPER_NAMESAKES_SQL = """
SELECT a.customer_id, b.customer_id AS other_customer_id, a.first_name, a.last_name, a.state
FROM shoppers a JOIN shoppers b
  ON a.first_name = b.first_name AND a.last_name = b.last_name AND a.state = b.state
WHERE a.customer_id <> b.customer_id
"""

SHOPPER_TENURE_SQL = """
WITH m AS (
  SELECT customer_id, registered_on,
         (2026 - year(registered_on)) * 12 + (1 - month(registered_on))
           - CASE WHEN 1 < day(registered_on) THEN 1 ELSE 0 END AS months
  FROM shoppers
)
SELECT customer_id, CAST(floor(months / 12) AS INTEGER) AS years,
       CAST(((months % 12) + 12) % 12 AS INTEGER) AS months_rem,
       CAST(DATE '2026-01-01' - registered_on AS INTEGER) AS total_days
FROM m
"""

STATE_ORDER_COUNTS_SQL = """
SELECT lower(trim(s.state, ' ')) AS state, COUNT(*) AS orders,
       COUNT(DISTINCT h.customer_id) AS buyers
FROM order_headers h JOIN shoppers s ON s.customer_id = h.customer_id
GROUP BY 1
"""

DROP_MISSING_SQL = """
SELECT * FROM shoppers WHERE state IS NOT NULL AND registered_on IS NOT NULL
"""

REGION_NATION_CUSTOMER_CHAIN_SQL = """
SELECT r.r_regionkey, r.r_name, n.n_nationkey, n.n_name, c.c_custkey, c.c_name
FROM region r LEFT JOIN nation n ON n.n_regionkey = r.r_regionkey
LEFT JOIN customer c ON c.c_nationkey = n.n_nationkey
"""

MANAGER_REPORT_SQL = """
SELECT c.c_custkey, c.c_name, m.c_custkey AS manager_key, m.c_name AS manager_name,
       m.c_acctbal AS manager_acctbal
FROM customer c LEFT JOIN customer m
  ON c.c_custkey >= 10 AND m.c_custkey = c.c_custkey // 10
"""

BALANCE_BANDS_SQL = """
SELECT c_custkey,
       CASE WHEN c_acctbal >= 5000 THEN 'A' WHEN c_acctbal >= 1000 THEN 'B' ELSE 'C' END AS band,
       greatest(CASE WHEN c_acctbal >= 5000 THEN c_acctbal * 0.10
                     WHEN c_acctbal >= 1000 THEN c_acctbal * 0.05 ELSE 0.0 END, 0.0) AS bonus
FROM customer
"""

SALES_INGEST_SQL = """
WITH ol AS (SELECT *, COUNT(*) OVER (PARTITION BY order_item_id, order_id, product_id,
                                     quantity, price_per_unit) AS n,
                   ROW_NUMBER() OVER (PARTITION BY order_item_id, order_id, product_id,
                                      quantity, price_per_unit) AS rn
            FROM order_lines)
SELECT 'order_lines' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE rn = 1
                        AND order_id IN (SELECT order_id FROM order_headers)
                        AND product_id IN (SELECT product_id FROM product_catalog)) AS rows_kept,
       COUNT(*) - COUNT(*) FILTER (WHERE rn = 1
                        AND order_id IN (SELECT order_id FROM order_headers)
                        AND product_id IN (SELECT product_id FROM product_catalog))
         AS rows_quarantined
FROM ol
"""

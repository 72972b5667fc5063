"""Feature and preparation jobs as plain SQL (DuckDB dialect), for checking."""

CUSTOMER_FEATURES_SQL = """
WITH lines AS (
  SELECT DISTINCT l.order_item_id, l.order_id, l.product_id, l.quantity, l.price_per_unit
  FROM order_lines l),
j AS (SELECT h.customer_id, h.order_id, CAST(l.quantity * l.price_per_unit AS DECIMAL(38,2)) AS rev
      FROM lines l JOIN order_headers h ON l.order_id = h.order_id
      WHERE h.order_date < DATE '2025-07-01'),
hist AS (SELECT customer_id, COUNT(DISTINCT order_id) AS n, SUM(rev) AS spend
         FROM j GROUP BY customer_id),
act AS (SELECT customer_id, bool_or(order_date < DATE '2025-07-01') AS before,
               bool_or(order_date >= DATE '2025-07-01') AS after
        FROM order_headers WHERE order_date IS NOT NULL GROUP BY customer_id)
SELECT s.customer_id, CAST(DATE '2025-07-01' - s.registered_on AS INTEGER) AS tenure_days,
       CAST(COALESCE(h.n, 0) AS BIGINT) AS order_count,
       CAST(COALESCE(h.spend, 0) AS DECIMAL(38,2)) AS spend,
       CASE WHEN COALESCE(h.n, 0) > 0 THEN CAST(COALESCE(h.spend, 0) AS DOUBLE) / h.n END
         AS avg_order,
       lower(trim(s.state)) AS state,
       CASE WHEN COALESCE(a.before, false) AND NOT COALESCE(a.after, false) THEN 1 ELSE 0 END
         AS churned
FROM shoppers s LEFT JOIN hist h ON s.customer_id = h.customer_id
LEFT JOIN act a ON s.customer_id = a.customer_id
"""

ENCODE_LABEL_SQL = """
WITH lv AS (SELECT state, CAST(row_number() OVER (ORDER BY state COLLATE "binary") - 1 AS INTEGER)
                   AS state_code
            FROM (SELECT DISTINCT state FROM shoppers WHERE state IS NOT NULL))
SELECT s.customer_id, s.state, lv.state_code FROM shoppers s LEFT JOIN lv ON s.state = lv.state
"""

ENCODE_FREQUENCY_SQL = """
SELECT order_item_id, product_id, COUNT(*) OVER (PARTITION BY product_id) AS product_freq
FROM order_lines
"""

IMPUTE_SIMPLE_SQL = """
WITH med AS (SELECT CAST(round(quantile_cont(CAST(cogs AS DECIMAL(18,4)), 0.5), 2)
                         AS DECIMAL(12,2)) AS m
             FROM product_catalog WHERE cogs IS NOT NULL),
mode AS (SELECT category_id AS c FROM product_catalog WHERE category_id IS NOT NULL
         GROUP BY category_id ORDER BY COUNT(*) DESC, category_id LIMIT 1)
SELECT product_id, CAST(COALESCE(cogs, (SELECT m FROM med)) AS DECIMAL(12,2)) AS cogs,
       CAST(COALESCE(category_id, (SELECT c FROM mode)) AS INTEGER) AS category_id
FROM product_catalog
"""

_FEATURES_CTE = "WITH f AS (" + CUSTOMER_FEATURES_SQL + ")\n"

SCALE_STANDARD_SQL = _FEATURES_CTE + """
, st AS (SELECT AVG(tenure_days) AS mt, STDDEV_POP(tenure_days) AS st,
                AVG(order_count) AS mo, STDDEV_POP(order_count) AS so,
                AVG(CAST(spend AS DOUBLE)) AS ms, STDDEV_POP(CAST(spend AS DOUBLE)) AS ss FROM f)
SELECT customer_id,
       CASE WHEN tenure_days IS NULL THEN NULL WHEN st > 0 THEN (tenure_days - mt) / st
            ELSE 0.0 END AS tenure_z,
       CASE WHEN order_count IS NULL THEN NULL WHEN so > 0 THEN (order_count - mo) / so
            ELSE 0.0 END AS order_count_z,
       CASE WHEN spend IS NULL THEN NULL WHEN ss > 0 THEN (CAST(spend AS DOUBLE) - ms) / ss
            ELSE 0.0 END AS spend_z
FROM f, st
"""

SELECT_BY_VARIANCE_SQL = _FEATURES_CTE + """
, v AS (SELECT 'tenure_days' AS column_name, VAR_SAMP(tenure_days) AS variance FROM f
        UNION ALL SELECT 'order_count', VAR_SAMP(order_count) FROM f
        UNION ALL SELECT 'spend', VAR_SAMP(CAST(spend AS DOUBLE)) FROM f
        UNION ALL SELECT 'avg_order', VAR_SAMP(avg_order) FROM f)
SELECT column_name, variance, CAST(r AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY variance DESC NULLS LAST, column_name) AS r FROM v)
WHERE r <= 3
"""

REGRESS_SIMPLE_SQL = """
SELECT p.category_id, COUNT(*) AS n,
       CASE WHEN VAR_POP(CAST(p.price AS DOUBLE)) > 0
            THEN REGR_SLOPE(CAST(l.price_per_unit AS DOUBLE), CAST(p.price AS DOUBLE)) END
         AS slope,
       CASE WHEN VAR_POP(CAST(p.price AS DOUBLE)) > 0
            THEN REGR_INTERCEPT(CAST(l.price_per_unit AS DOUBLE), CAST(p.price AS DOUBLE)) END
         AS intercept
FROM order_lines l JOIN product_catalog p ON l.product_id = p.product_id
WHERE l.price_per_unit IS NOT NULL AND p.price IS NOT NULL
GROUP BY p.category_id
"""

TOP_LABELS_SQL = """
WITH x AS (SELECT vec_id, unnest(embedding) AS v, unnest(generate_series(0, len(embedding) - 1))
                  AS pos
           FROM embeddings WHERE embedding IS NOT NULL),
s AS (SELECT vec_id, pos, exp(CAST(v AS DOUBLE) - MAX(CAST(v AS DOUBLE)) OVER (PARTITION BY vec_id))
             AS e FROM x),
p AS (SELECT vec_id, pos, e / SUM(e) OVER (PARTITION BY vec_id) AS p FROM s)
SELECT vec_id, CAST(r AS INTEGER) AS rank, 'l' || pos AS label, p FROM (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY p DESC, pos) AS r FROM p)
WHERE r <= 5
"""

"""The statistics jobs written as plain SQL (DuckDB dialect), for checking."""

PROFILE_TABLE_SQL = """
WITH n AS (SELECT COUNT(*) AS rows,
                  COUNT(*) FILTER (WHERE order_item_id IS NULL) AS a,
                  COUNT(*) FILTER (WHERE order_id IS NULL) AS b,
                  COUNT(*) FILTER (WHERE product_id IS NULL) AS c,
                  COUNT(*) FILTER (WHERE quantity IS NULL) AS d,
                  COUNT(*) FILTER (WHERE price_per_unit IS NULL) AS e FROM order_lines)
SELECT column_name, data_type, rows, nulls, 100.0 * nulls / rows AS null_pct FROM (
  SELECT 'order_item_id' AS column_name, 'bigint' AS data_type, rows, a AS nulls FROM n
  UNION ALL SELECT 'order_id', 'bigint', rows, b FROM n
  UNION ALL SELECT 'product_id', 'bigint', rows, c FROM n
  UNION ALL SELECT 'quantity', 'int', rows, d FROM n
  UNION ALL SELECT 'price_per_unit', 'decimal(12,2)', rows, e FROM n)
"""

DESCRIBE_NUMERIC_SQL = """
WITH long AS (
  SELECT 'quantity' AS column_name, CAST(quantity AS DOUBLE) AS v FROM order_lines
  UNION ALL SELECT 'price_per_unit', CAST(price_per_unit AS DOUBLE) FROM order_lines)
SELECT column_name, COUNT(v) AS n, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev, MIN(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3, MAX(v) AS max
FROM long GROUP BY column_name
"""

CENTRAL_TENDENCY_SQL = """
WITH v AS (SELECT event_type, value FROM events WHERE value IS NOT NULL),
c AS (SELECT event_type, value, COUNT(*) AS k FROM v GROUP BY ALL),
m AS (SELECT event_type, value AS mode FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY event_type ORDER BY k DESC, value) AS r
        FROM c) WHERE r = 1)
SELECT v.event_type, AVG(v.value) AS mean, quantile_cont(v.value, 0.5) AS median,
       ANY_VALUE(m.mode) AS mode
FROM v JOIN m ON v.event_type IS NOT DISTINCT FROM m.event_type GROUP BY v.event_type
"""

DISPERSION_SQL = """
SELECT event_type, MAX(value) - MIN(value) AS value_range, VAR_POP(value) AS var_pop,
       STDDEV_POP(value) AS stddev_pop
FROM events WHERE value IS NOT NULL GROUP BY event_type
"""

QUANTILES_SQL = """
SELECT p.category_id,
       quantile_cont(CAST(l.price_per_unit AS DOUBLE), 0.10) AS p10,
       quantile_cont(CAST(l.price_per_unit AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(l.price_per_unit AS DOUBLE), 0.50) AS p50,
       quantile_cont(CAST(l.price_per_unit AS DOUBLE), 0.75) AS p75,
       quantile_cont(CAST(l.price_per_unit AS DOUBLE), 0.90) AS p90,
       quantile_cont(CAST(l.price_per_unit AS DOUBLE), 0.75)
         - quantile_cont(CAST(l.price_per_unit AS DOUBLE), 0.25) AS iqr
FROM order_lines l JOIN product_catalog p ON l.product_id = p.product_id
WHERE l.price_per_unit IS NOT NULL
GROUP BY p.category_id
"""

BOX_SUMMARY_SQL = """
WITH d AS (
  SELECT lower(trim(s.shipping_providers)) AS provider,
         CAST(s.shipping_date - h.order_date AS DOUBLE) AS delay
  FROM shipments s JOIN order_headers h ON s.order_id = h.order_id
  WHERE s.shipping_date IS NOT NULL AND h.order_date IS NOT NULL),
q AS (SELECT provider, quantile_cont(delay, 0.25) AS q1, quantile_cont(delay, 0.5) AS median,
             quantile_cont(delay, 0.75) AS q3 FROM d GROUP BY provider)
SELECT q.provider, q1, median, q3,
       MIN(delay) FILTER (WHERE delay >= q1 - 1.5 * (q3 - q1)
                          AND delay <= q3 + 1.5 * (q3 - q1)) AS low_whisker,
       MAX(delay) FILTER (WHERE delay >= q1 - 1.5 * (q3 - q1)
                          AND delay <= q3 + 1.5 * (q3 - q1)) AS high_whisker,
       COUNT(*) FILTER (WHERE delay < q1 - 1.5 * (q3 - q1)
                        OR delay > q3 + 1.5 * (q3 - q1)) AS outliers
FROM d JOIN q ON d.provider IS NOT DISTINCT FROM q.provider
GROUP BY q.provider, q1, median, q3
"""

SHAPE_MOMENTS_SQL = """
WITH v AS (SELECT event_type, value FROM events WHERE value IS NOT NULL),
m AS (SELECT event_type, AVG(value) AS mu FROM v GROUP BY event_type),
c AS (SELECT v.event_type, AVG(POWER(value - mu, 2)) AS m2, AVG(POWER(value - mu, 3)) AS m3,
             AVG(POWER(value - mu, 4)) AS m4
      FROM v JOIN m ON v.event_type IS NOT DISTINCT FROM m.event_type GROUP BY v.event_type)
SELECT event_type, CASE WHEN m2 > 0 THEN m3 / POWER(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS excess_kurtosis
FROM c
"""

FREQUENCY_TABLE_SQL = """
WITH t AS (SELECT order_id, CAST(SUM(quantity) AS BIGINT) AS n FROM order_lines
           GROUP BY order_id HAVING COUNT(quantity) > 0),
g AS (SELECT UNNEST(generate_series((SELECT MIN(n) FROM t), (SELECT MAX(n) FROM t))) AS n_items)
SELECT g.n_items, COUNT(t.order_id) AS orders FROM g LEFT JOIN t ON t.n = g.n_items
GROUP BY g.n_items
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(price_per_unit AS DOUBLE) AS x FROM order_lines
           WHERE price_per_unit IS NOT NULL),
b AS (SELECT MIN(x) AS lo, MAX(x) AS hi, (MAX(x) - MIN(x)) / 20 AS w FROM v),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 21) t(i))
SELECT bins.bin, b.lo + (bins.bin - 1) * b.w AS lo,
       CASE WHEN bins.bin = 20 THEN b.hi ELSE b.lo + bins.bin * b.w END AS hi,
       (SELECT COUNT(*) FROM v WHERE LEAST(CAST(FLOOR((x - b.lo) / b.w) AS INTEGER) + 1, 20)
                                      = bins.bin) AS count
FROM bins, b
"""

DENSITY_CURVE_SQL = """
WITH v AS (SELECT event_type, value FROM events WHERE value IS NOT NULL),
s AS (SELECT event_type, COUNT(*) AS n, STDDEV_SAMP(value) AS sd, MIN(value) AS lo,
             MAX(value) AS hi FROM v GROUP BY event_type HAVING COUNT(*) >= 2),
g AS (SELECT s.*, sd * POWER(n, -0.2) AS h, CAST(j AS INTEGER) AS j,
             lo + j * (hi - lo) / 100 AS x
      FROM s, range(0, 101) t(j) WHERE sd > 0)
SELECT g.event_type, g.j, g.x,
       SUM(EXP(-0.5 * POWER((g.x - v.value) / g.h, 2)) / (g.h * SQRT(2 * PI()))) / g.n
         AS density
FROM g JOIN v ON g.event_type IS NOT DISTINCT FROM v.event_type
GROUP BY g.event_type, g.j, g.x, g.n
"""

COVARIANCE_CORRELATION_SQL = """
SELECT p.category_id, COUNT(*) AS n,
       CASE WHEN COUNT(*) >= 2 THEN COVAR_SAMP(CAST(l.quantity AS DOUBLE),
                                               CAST(l.price_per_unit AS DOUBLE)) END
         AS covariance,
       CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(CAST(l.quantity AS DOUBLE)) > 0
                 AND STDDEV_SAMP(CAST(l.price_per_unit AS DOUBLE)) > 0
            THEN COVAR_SAMP(CAST(l.quantity AS DOUBLE), CAST(l.price_per_unit AS DOUBLE))
                 / (STDDEV_SAMP(CAST(l.quantity AS DOUBLE))
                    * STDDEV_SAMP(CAST(l.price_per_unit AS DOUBLE))) END AS correlation
FROM order_lines l JOIN product_catalog p ON l.product_id = p.product_id
WHERE l.quantity IS NOT NULL AND l.price_per_unit IS NOT NULL
GROUP BY p.category_id
"""

_CORR_COLS = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS x, '{b}' AS y, CASE WHEN STDDEV_SAMP({a}) FILTER (WHERE {b} IS NOT NULL) > 0"
    f" AND STDDEV_SAMP({b}) FILTER (WHERE {a} IS NOT NULL) > 0 THEN "
    f"COVAR_SAMP({a}, {b}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) / "
    f"(STDDEV_SAMP({a}) FILTER (WHERE {b} IS NOT NULL) * STDDEV_SAMP({b}) "
    f"FILTER (WHERE {a} IS NOT NULL)) END AS r FROM lineitem"
    for a in _CORR_COLS for b in _CORR_COLS)

PROPORTION_INTERVAL_SQL = """
WITH o AS (SELECT order_id, MAX(CASE WHEN payment_status = 'failed' THEN 1 ELSE 0 END) AS retried,
                  CAST(date_trunc('month', MIN(payment_date)) AS DATE) AS month
           FROM payments GROUP BY order_id),
m AS (SELECT month, COUNT(*) AS n, AVG(retried) AS p FROM o GROUP BY month)
SELECT month, n, p, p - 1.6448536269514722 * SQRT(p * (1 - p) / n) AS lower,
       p + 1.6448536269514722 * SQRT(p * (1 - p) / n) AS upper
FROM m
"""

SCORE_COUNTS_SQL = """
WITH c AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
                  COUNT(*) AS orders
           FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
           GROUP BY ALL),
l AS (SELECT AVG(orders) AS lam FROM c)
SELECT customer_id, month, orders, lam AS lambda,
       EXP(orders * LN(lam) - lam - LGAMMA(orders + 1)) AS pmf,
       GREATEST(0.0, 1.0 - (SELECT COALESCE(SUM(EXP(i * LN(lam) - lam - LGAMMA(i + 1))), 0)
                            FROM range(0, orders) t(i))) AS upper
FROM c, l
"""

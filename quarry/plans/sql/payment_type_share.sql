WITH p AS (SELECT DISTINCT * FROM order_payments),
     t AS (SELECT payment_type, COUNT(*) AS n_payments, SUM(payment_value) AS value FROM p GROUP BY payment_type)
SELECT payment_type, n_payments, CAST(value AS DECIMAL(22,2)) AS value,
       100.0 * n_payments / SUM(n_payments) OVER () AS row_share,
       CASE WHEN SUM(value) OVER () <> 0 THEN 100.0 * CAST(value AS DOUBLE) / CAST(SUM(value) OVER () AS DOUBLE) END AS value_share
FROM t

WITH b AS (
  SELECT g.state, c.customer_unique_id, COUNT(DISTINCT o.order_id) AS n_orders
  FROM shop_orders o
  LEFT JOIN customers c USING (customer_id)
  LEFT JOIN geo g ON g.zip_code_prefix = c.customer_zip_code_prefix
  WHERE c.customer_unique_id IS NOT NULL
  GROUP BY 1, 2)
SELECT state, COUNT(*) AS n_buyers,
       COUNT(*) FILTER (WHERE n_orders >= 2) AS n_repeat_buyers,
       100.0 * COUNT(*) FILTER (WHERE n_orders >= 2) / COUNT(*) AS repeat_share
FROM b GROUP BY state

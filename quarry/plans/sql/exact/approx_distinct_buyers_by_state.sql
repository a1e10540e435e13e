-- Exact distinct buyers; the estimate must stay within 5% (or 5 buyers under 100).
SELECT g.state, COUNT(DISTINCT c.customer_unique_id) AS n_buyers_est
FROM shop_orders o LEFT JOIN customers c USING (customer_id) LEFT JOIN geo g ON g.zip_code_prefix = c.customer_zip_code_prefix
GROUP BY g.state

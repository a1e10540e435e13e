SELECT g.state, COUNT(DISTINCT o.order_id) AS n_orders, COUNT(DISTINCT c.customer_unique_id) AS n_buyers
FROM shop_orders o LEFT JOIN customers c USING (customer_id) LEFT JOIN geo g ON g.zip_code_prefix = c.customer_zip_code_prefix
GROUP BY g.state

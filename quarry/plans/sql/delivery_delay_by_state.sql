WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL)
SELECT g.state, COUNT(*) AS n_delivered,
       AVG(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400e6 AS mean_days,
       100.0 * COUNT(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE)) / COUNT(*) AS late_share
FROM o LEFT JOIN customers c USING (customer_id) LEFT JOIN geo g ON g.zip_code_prefix = c.customer_zip_code_prefix
GROUP BY g.state

WITH kept_buyers AS (
  SELECT customer_unique_id FROM customers JOIN shop_orders USING (customer_id)
  WHERE (order_purchase_timestamp < (SELECT MAX(order_purchase_timestamp) - INTERVAL 17520 HOUR FROM shop_orders)) IS NOT TRUE),
gone AS (
  SELECT customer_id, customer_unique_id FROM customers c
  WHERE customer_unique_id IN (SELECT customer_unique_id FROM customers JOIN shop_orders USING (customer_id))
    AND NOT EXISTS (SELECT 1 FROM kept_buyers k WHERE k.customer_unique_id = c.customer_unique_id)),
gone_orders AS (SELECT order_id FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM gone) AND order_id IS NOT NULL),
counted AS (
  SELECT 'customers' AS table_name, COUNT(*) AS n, COUNT(*) FILTER (customer_unique_id IN (SELECT customer_unique_id FROM gone)) AS r FROM customers
  UNION ALL SELECT 'shop_orders', COUNT(*), COUNT(*) FILTER (order_id IN (FROM gone_orders)) FROM shop_orders
  UNION ALL SELECT 'order_items', COUNT(*), COUNT(*) FILTER (order_id IN (FROM gone_orders)) FROM order_items
  UNION ALL SELECT 'order_payments', COUNT(*), COUNT(*) FILTER (order_id IN (FROM gone_orders)) FROM order_payments
  UNION ALL SELECT 'order_reviews', COUNT(*), COUNT(*) FILTER (order_id IN (FROM gone_orders)) FROM order_reviews
  UNION ALL SELECT 'order_handovers', COUNT(*), COUNT(*) FILTER (order_id IN (FROM gone_orders)) FROM order_handovers
  UNION ALL SELECT 'review_products', COUNT(*), COUNT(*) FILTER (order_id IN (FROM gone_orders)) FROM review_products)
SELECT table_name, n AS rows_read, r AS rows_removed, n - r AS rows_kept FROM counted

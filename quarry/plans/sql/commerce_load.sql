-- Per table: rows read, exact copies beyond the first, rows whose key is NULL
-- or claimed by two different rows, and the rest, which are written.
SELECT 'shop_orders' AS table_name,
       CAST(SUM(d.copies) AS BIGINT) AS rows_read,
       CAST(SUM(d.copies - 1) AS BIGINT) AS rows_duplicate,
       CAST(COUNT(*) FILTER (WHERE d.order_id IS NULL OR c.claims > 1) AS BIGINT) AS rows_quarantined,
       CAST(COUNT(*) FILTER (WHERE NOT (d.order_id IS NULL OR c.claims > 1)) AS BIGINT) AS rows_written
FROM (SELECT *, COUNT(*) AS copies FROM shop_orders GROUP BY ALL) d
  LEFT JOIN (SELECT order_id, COUNT(*) AS claims FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY order_id) c
    ON d.order_id = c.order_id
UNION ALL
SELECT 'order_items' AS table_name,
       CAST(SUM(d.copies) AS BIGINT) AS rows_read,
       CAST(SUM(d.copies - 1) AS BIGINT) AS rows_duplicate,
       CAST(COUNT(*) FILTER (WHERE d.order_id IS NULL OR d.order_item_id IS NULL OR c.claims > 1) AS BIGINT) AS rows_quarantined,
       CAST(COUNT(*) FILTER (WHERE NOT (d.order_id IS NULL OR d.order_item_id IS NULL OR c.claims > 1)) AS BIGINT) AS rows_written
FROM (SELECT *, COUNT(*) AS copies FROM order_items GROUP BY ALL) d
  LEFT JOIN (SELECT order_id, order_item_id, COUNT(*) AS claims FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id, order_item_id) c
    ON d.order_id = c.order_id AND d.order_item_id = c.order_item_id
UNION ALL
SELECT 'order_payments' AS table_name,
       CAST(SUM(d.copies) AS BIGINT) AS rows_read,
       CAST(SUM(d.copies - 1) AS BIGINT) AS rows_duplicate,
       CAST(COUNT(*) FILTER (WHERE d.order_id IS NULL OR d.payment_sequential IS NULL OR c.claims > 1) AS BIGINT) AS rows_quarantined,
       CAST(COUNT(*) FILTER (WHERE NOT (d.order_id IS NULL OR d.payment_sequential IS NULL OR c.claims > 1)) AS BIGINT) AS rows_written
FROM (SELECT *, COUNT(*) AS copies FROM order_payments GROUP BY ALL) d
  LEFT JOIN (SELECT order_id, payment_sequential, COUNT(*) AS claims FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id, payment_sequential) c
    ON d.order_id = c.order_id AND d.payment_sequential = c.payment_sequential
UNION ALL
SELECT 'order_reviews' AS table_name,
       CAST(SUM(d.copies) AS BIGINT) AS rows_read,
       CAST(SUM(d.copies - 1) AS BIGINT) AS rows_duplicate,
       CAST(COUNT(*) FILTER (WHERE d.review_id IS NULL OR d.order_id IS NULL OR c.claims > 1) AS BIGINT) AS rows_quarantined,
       CAST(COUNT(*) FILTER (WHERE NOT (d.review_id IS NULL OR d.order_id IS NULL OR c.claims > 1)) AS BIGINT) AS rows_written
FROM (SELECT *, COUNT(*) AS copies FROM order_reviews GROUP BY ALL) d
  LEFT JOIN (SELECT review_id, order_id, COUNT(*) AS claims FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY review_id, order_id) c
    ON d.review_id = c.review_id AND d.order_id = c.order_id
UNION ALL
SELECT 'customers' AS table_name,
       CAST(SUM(d.copies) AS BIGINT) AS rows_read,
       CAST(SUM(d.copies - 1) AS BIGINT) AS rows_duplicate,
       CAST(COUNT(*) FILTER (WHERE d.customer_id IS NULL OR c.claims > 1) AS BIGINT) AS rows_quarantined,
       CAST(COUNT(*) FILTER (WHERE NOT (d.customer_id IS NULL OR c.claims > 1)) AS BIGINT) AS rows_written
FROM (SELECT *, COUNT(*) AS copies FROM customers GROUP BY ALL) d
  LEFT JOIN (SELECT customer_id, COUNT(*) AS claims FROM (SELECT DISTINCT * FROM customers) GROUP BY customer_id) c
    ON d.customer_id = c.customer_id
UNION ALL
SELECT 'sellers' AS table_name,
       CAST(SUM(d.copies) AS BIGINT) AS rows_read,
       CAST(SUM(d.copies - 1) AS BIGINT) AS rows_duplicate,
       CAST(COUNT(*) FILTER (WHERE d.seller_id IS NULL OR c.claims > 1) AS BIGINT) AS rows_quarantined,
       CAST(COUNT(*) FILTER (WHERE NOT (d.seller_id IS NULL OR c.claims > 1)) AS BIGINT) AS rows_written
FROM (SELECT *, COUNT(*) AS copies FROM sellers GROUP BY ALL) d
  LEFT JOIN (SELECT seller_id, COUNT(*) AS claims FROM (SELECT DISTINCT * FROM sellers) GROUP BY seller_id) c
    ON d.seller_id = c.seller_id
UNION ALL
SELECT 'products' AS table_name,
       CAST(SUM(d.copies) AS BIGINT) AS rows_read,
       CAST(SUM(d.copies - 1) AS BIGINT) AS rows_duplicate,
       CAST(COUNT(*) FILTER (WHERE d.product_id IS NULL OR c.claims > 1) AS BIGINT) AS rows_quarantined,
       CAST(COUNT(*) FILTER (WHERE NOT (d.product_id IS NULL OR c.claims > 1)) AS BIGINT) AS rows_written
FROM (SELECT *, COUNT(*) AS copies FROM products GROUP BY ALL) d
  LEFT JOIN (SELECT product_id, COUNT(*) AS claims FROM (SELECT DISTINCT * FROM products) GROUP BY product_id) c
    ON d.product_id = c.product_id
UNION ALL
SELECT 'geo' AS table_name,
       CAST(SUM(d.copies) AS BIGINT) AS rows_read,
       CAST(SUM(d.copies - 1) AS BIGINT) AS rows_duplicate,
       CAST(COUNT(*) FILTER (WHERE d.zip_code_prefix IS NULL OR c.claims > 1) AS BIGINT) AS rows_quarantined,
       CAST(COUNT(*) FILTER (WHERE NOT (d.zip_code_prefix IS NULL OR c.claims > 1)) AS BIGINT) AS rows_written
FROM (SELECT *, COUNT(*) AS copies FROM geo GROUP BY ALL) d
  LEFT JOIN (SELECT zip_code_prefix, COUNT(*) AS claims FROM (SELECT DISTINCT * FROM geo) GROUP BY zip_code_prefix) c
    ON d.zip_code_prefix = c.zip_code_prefix

SELECT o.order_id,
       (SELECT any_value(customer_unique_id) FROM customers c WHERE c.customer_id = o.customer_id) AS customer_unique_id,
       (SELECT any_value(g.state) FROM customers c JOIN geo g ON g.zip_code_prefix = c.customer_zip_code_prefix WHERE c.customer_id = o.customer_id) AS state,
       o.order_status,
       CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items) i WHERE i.order_id = o.order_id) AS n_items,
       (SELECT COUNT(DISTINCT seller_id) FROM order_items i WHERE i.order_id = o.order_id) AS n_sellers,
       CAST(coalesce((SELECT SUM(price) FROM (SELECT DISTINCT * FROM order_items) i WHERE i.order_id = o.order_id), 0) AS DECIMAL(22,2)) AS items_total,
       CAST(coalesce((SELECT SUM(freight_value) FROM (SELECT DISTINCT * FROM order_items) i WHERE i.order_id = o.order_id), 0) AS DECIMAL(22,2)) AS freight_total,
       CAST(coalesce((SELECT SUM(payment_value) FROM (SELECT DISTINCT * FROM order_payments) p WHERE p.order_id = o.order_id), 0) AS DECIMAL(22,2)) AS paid_total,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_reviews) r WHERE r.order_id = o.order_id) AS n_reviews,
       (SELECT AVG(review_score) FROM (SELECT DISTINCT * FROM order_reviews) r WHERE r.order_id = o.order_id) AS mean_score,
       date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400e6 AS delivery_days,
       CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) AS is_late
FROM (SELECT DISTINCT * FROM shop_orders) o

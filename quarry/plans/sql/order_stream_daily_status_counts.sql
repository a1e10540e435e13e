SELECT CAST(order_purchase_timestamp AS DATE) AS day, order_status, COUNT(DISTINCT order_id) AS n_orders
FROM shop_orders GROUP BY 1, 2

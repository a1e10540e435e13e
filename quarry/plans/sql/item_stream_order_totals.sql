SELECT order_id, COUNT(*) AS n_items, CAST(SUM(price) AS DECIMAL(22,2)) AS total_price,
       CAST(SUM(freight_value) AS DECIMAL(22,2)) AS total_freight, MAX(order_item_id) AS last_item_id
FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id

WITH i AS (SELECT DISTINCT * FROM order_items), o AS (SELECT DISTINCT * FROM shop_orders)
SELECT p.product_category_name_english AS category, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
       COUNT(*) AS n_items, CAST(SUM(i.price) AS DECIMAL(22,2)) AS revenue
FROM i JOIN o USING (order_id) LEFT JOIN products p USING (product_id)
WHERE o.order_status = 'delivered'
GROUP BY 1, 2

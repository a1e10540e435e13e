SELECT DISTINCT review_id, order_id, review_score, review_creation_date,
       date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE))::INT AS days_late
FROM order_reviews JOIN shop_orders USING (order_id)
WHERE review_score <= 2 AND CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)

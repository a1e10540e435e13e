WITH s AS (SELECT DISTINCT order_id, seller_id FROM order_items),
     r AS (SELECT DISTINCT order_id, review_id, review_score FROM order_reviews WHERE review_score IS NOT NULL),
     o AS (SELECT DISTINCT order_id, CAST(date_trunc('quarter', order_purchase_timestamp) AS DATE) AS quarter FROM shop_orders)
SELECT s.seller_id, o.quarter, COUNT(*) AS n_reviews, AVG(r.review_score) AS mean_score
FROM r JOIN o USING (order_id) JOIN s USING (order_id)
GROUP BY 1, 2

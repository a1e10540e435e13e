WITH r AS (SELECT DISTINCT * FROM order_reviews),
     os AS (SELECT DISTINCT order_id, seller_id FROM order_items)
SELECT seller_id, COUNT(*) AS n_reviews, AVG(review_score) AS mean_score
FROM r JOIN os USING (order_id) GROUP BY seller_id

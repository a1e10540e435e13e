WITH oc AS (SELECT DISTINCT i.order_id, p.product_category_name_english AS category
            FROM order_items i JOIN products p USING (product_id)
            WHERE p.product_category_name_english IS NOT NULL),
     r AS (SELECT DISTINCT order_id, review_id, review_score FROM order_reviews WHERE review_score IS NOT NULL),
     o AS (SELECT DISTINCT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month FROM shop_orders)
SELECT oc.category, o.month, COUNT(*) AS n_reviews, AVG(r.review_score) AS mean_score
FROM r JOIN o USING (order_id) JOIN oc USING (order_id)
GROUP BY 1, 2

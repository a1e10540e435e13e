-- Mean review score per customer state, through order -> customer -> zip -> geo.
WITH r AS (SELECT DISTINCT * FROM order_reviews),
     o AS (SELECT DISTINCT * FROM shop_orders)
SELECT g.state, MAX(g.state_name) AS state_name, AVG(r.review_score) AS mean_review
FROM r
LEFT JOIN o USING (order_id)
LEFT JOIN customers c USING (customer_id)
LEFT JOIN geo g ON c.customer_zip_code_prefix = g.zip_code_prefix
GROUP BY g.state

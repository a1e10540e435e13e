WITH r AS (SELECT DISTINCT * FROM order_reviews), o AS (SELECT DISTINCT * FROM shop_orders),
     j AS (SELECT g.state, r.review_score FROM r LEFT JOIN o USING (order_id)
           LEFT JOIN customers c USING (customer_id) LEFT JOIN geo g ON c.customer_zip_code_prefix = g.zip_code_prefix),
     t AS (SELECT state, review_score, COUNT(*) AS n_reviews FROM j GROUP BY state, review_score)
SELECT state, review_score, n_reviews, 100.0 * n_reviews / SUM(n_reviews) OVER (PARTITION BY state) AS share FROM t

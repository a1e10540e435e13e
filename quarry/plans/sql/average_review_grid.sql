WITH r AS (SELECT DISTINCT * FROM order_reviews),
     o AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
     oc AS (SELECT DISTINCT i.order_id, p.product_category_name_english AS category
            FROM order_items i JOIN products p USING (product_id)
            WHERE p.product_category_name_english IS NOT NULL)
SELECT g.state_name, oc.category, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
       AVG(r.review_score) AS avg_review, COUNT(*) AS n_reviews
FROM r JOIN o USING (order_id)
JOIN customers c ON c.customer_id = o.customer_id
JOIN geo g ON g.zip_code_prefix = c.customer_zip_code_prefix
JOIN oc ON oc.order_id = r.order_id
WHERE g.state_name IS NOT NULL
GROUP BY 1, 2, 3

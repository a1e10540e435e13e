WITH i AS (SELECT DISTINCT order_id, order_item_id, product_id, price FROM order_items),
     o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
     m AS (
       SELECT g.state, p.product_category_name_english AS category,
              COUNT(*) AS n_items, CAST(SUM(i.price) AS DECIMAL(22, 2)) AS revenue
       FROM i LEFT JOIN products p USING (product_id)
              LEFT JOIN o USING (order_id)
              LEFT JOIN customers c USING (customer_id)
              LEFT JOIN geo g ON g.zip_code_prefix = c.customer_zip_code_prefix
       GROUP BY 1, 2)
SELECT state, category, n_items, revenue,
       100.0 * n_items / SUM(n_items) OVER (PARTITION BY state) AS item_share,
       100.0 * CAST(revenue AS DOUBLE) / SUM(CAST(revenue AS DOUBLE)) OVER (PARTITION BY state) AS revenue_share
FROM m

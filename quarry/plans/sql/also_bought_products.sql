WITH bought AS (SELECT DISTINCT customer_unique_id AS buyer, product_id
                FROM order_items JOIN shop_orders USING (order_id) JOIN customers USING (customer_id)),
     buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
     shared AS (SELECT x.product_id, y.product_id AS also_bought_id, count(*) AS n_buyers
                FROM bought x JOIN bought y ON x.buyer = y.buyer AND x.product_id <> y.product_id GROUP BY ALL)
SELECT product_id, also_bought_id, n_buyers, n_buyers / n AS share FROM shared JOIN buyers USING (product_id)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n_buyers DESC, also_bought_id) <= 10

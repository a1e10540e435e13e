-- Non-NULL references of each relation after exact copies count once, and
-- how many of them find no parent row; list elements each count.
SELECT 'order_items.order_id->shop_orders.order_id' AS relation,
       CAST(COUNT(*) AS BIGINT) AS n_refs,
       CAST(COUNT(*) FILTER (WHERE ref NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS BIGINT) AS n_orphans
FROM (SELECT order_id AS ref FROM (SELECT DISTINCT * FROM order_items)) r WHERE ref IS NOT NULL
UNION ALL
SELECT 'order_payments.order_id->shop_orders.order_id' AS relation,
       CAST(COUNT(*) AS BIGINT) AS n_refs,
       CAST(COUNT(*) FILTER (WHERE ref NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS BIGINT) AS n_orphans
FROM (SELECT order_id AS ref FROM (SELECT DISTINCT * FROM order_payments)) r WHERE ref IS NOT NULL
UNION ALL
SELECT 'order_reviews.order_id->shop_orders.order_id' AS relation,
       CAST(COUNT(*) AS BIGINT) AS n_refs,
       CAST(COUNT(*) FILTER (WHERE ref NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS BIGINT) AS n_orphans
FROM (SELECT order_id AS ref FROM (SELECT DISTINCT * FROM order_reviews)) r WHERE ref IS NOT NULL
UNION ALL
SELECT 'shop_orders.customer_id->customers.customer_id' AS relation,
       CAST(COUNT(*) AS BIGINT) AS n_refs,
       CAST(COUNT(*) FILTER (WHERE ref NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS n_orphans
FROM (SELECT customer_id AS ref FROM (SELECT DISTINCT * FROM shop_orders)) r WHERE ref IS NOT NULL
UNION ALL
SELECT 'order_items.product_id->products.product_id' AS relation,
       CAST(COUNT(*) AS BIGINT) AS n_refs,
       CAST(COUNT(*) FILTER (WHERE ref NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS BIGINT) AS n_orphans
FROM (SELECT product_id AS ref FROM (SELECT DISTINCT * FROM order_items)) r WHERE ref IS NOT NULL
UNION ALL
SELECT 'order_items.seller_id->sellers.seller_id' AS relation,
       CAST(COUNT(*) AS BIGINT) AS n_refs,
       CAST(COUNT(*) FILTER (WHERE ref NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS BIGINT) AS n_orphans
FROM (SELECT seller_id AS ref FROM (SELECT DISTINCT * FROM order_items)) r WHERE ref IS NOT NULL
UNION ALL
SELECT 'customers.customer_zip_code_prefix->geo.zip_code_prefix' AS relation,
       CAST(COUNT(*) AS BIGINT) AS n_refs,
       CAST(COUNT(*) FILTER (WHERE ref NOT IN (SELECT zip_code_prefix FROM geo WHERE zip_code_prefix IS NOT NULL)) AS BIGINT) AS n_orphans
FROM (SELECT customer_zip_code_prefix AS ref FROM (SELECT DISTINCT * FROM customers)) r WHERE ref IS NOT NULL
UNION ALL
SELECT 'sellers.seller_zip_code_prefix->geo.zip_code_prefix' AS relation,
       CAST(COUNT(*) AS BIGINT) AS n_refs,
       CAST(COUNT(*) FILTER (WHERE ref NOT IN (SELECT zip_code_prefix FROM geo WHERE zip_code_prefix IS NOT NULL)) AS BIGINT) AS n_orphans
FROM (SELECT seller_zip_code_prefix AS ref FROM (SELECT DISTINCT * FROM sellers)) r WHERE ref IS NOT NULL
UNION ALL
SELECT 'movie_roles.movie_id->movies.id' AS relation,
       CAST(COUNT(*) AS BIGINT) AS n_refs,
       CAST(COUNT(*) FILTER (WHERE ref NOT IN (SELECT id FROM movies WHERE id IS NOT NULL)) AS BIGINT) AS n_orphans
FROM (SELECT movie_id AS ref FROM (SELECT DISTINCT * FROM movie_roles)) r WHERE ref IS NOT NULL
UNION ALL
SELECT 'movie_roles.actor_id->actors.id' AS relation,
       CAST(COUNT(*) AS BIGINT) AS n_refs,
       CAST(COUNT(*) FILTER (WHERE ref NOT IN (SELECT id FROM actors WHERE id IS NOT NULL)) AS BIGINT) AS n_orphans
FROM (SELECT actor_id AS ref FROM (SELECT DISTINCT * FROM movie_roles)) r WHERE ref IS NOT NULL
UNION ALL
SELECT 'movies.director_ids->directors.id' AS relation,
       CAST(COUNT(*) AS BIGINT) AS n_refs,
       CAST(COUNT(*) FILTER (WHERE ref NOT IN (SELECT id FROM directors WHERE id IS NOT NULL)) AS BIGINT) AS n_orphans
FROM (SELECT UNNEST(director_ids) AS ref FROM (SELECT DISTINCT * FROM movies)) r WHERE ref IS NOT NULL

WITH i AS (SELECT order_id, COUNT(*) AS n_items, SUM(price + freight_value) AS t FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
     p AS (SELECT order_id, COUNT(*) AS n_payments, SUM(payment_value) AS t FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id)
SELECT o.order_id, coalesce(i.n_items, 0) AS n_items, CAST(coalesce(i.t, 0) AS DECIMAL(22,2)) AS items_total,
       coalesce(p.n_payments, 0) AS n_payments, CAST(coalesce(p.t, 0) AS DECIMAL(22,2)) AS paid_total,
       CAST(coalesce(p.t, 0) - coalesce(i.t, 0) AS DECIMAL(23,2)) AS gap
FROM (SELECT DISTINCT order_id FROM shop_orders) o LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id)

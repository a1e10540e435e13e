WITH delivered AS (
    SELECT DISTINCT order_id, customer_unique_id, CAST(order_purchase_timestamp AS DATE) AS day
    FROM shop_orders JOIN customers USING (customer_id)
    WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL
),
paid AS (
    SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id
),
buyers AS (
    SELECT customer_unique_id, date_diff('day', max(day), (SELECT max(day) FROM delivered)) AS recency_days,
           count(*) AS n_orders, coalesce(sum(paid), 0) AS spent
    FROM delivered LEFT JOIN paid USING (order_id)
    GROUP BY customer_unique_id
)
SELECT *,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS m_score
FROM buyers

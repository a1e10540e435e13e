WITH months AS (
    SELECT DISTINCT customer_unique_id AS buyer, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
    FROM shop_orders JOIN customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL
),
ages AS (
    SELECT min(month) OVER (PARTITION BY buyer) AS cohort_month, month FROM months
),
grid AS (
    SELECT cohort_month, n_buyers,
           unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM months)) + 1)) AS months_since
    FROM (SELECT cohort_month, count(*) AS n_buyers FROM ages WHERE month = cohort_month GROUP BY cohort_month)
)
SELECT g.cohort_month, g.months_since, g.n_buyers, count(a.month) AS n_active, count(a.month) / g.n_buyers AS retention
FROM grid g
LEFT JOIN ages a ON a.cohort_month = g.cohort_month AND date_diff('month', a.cohort_month, a.month) = g.months_since
GROUP BY g.cohort_month, g.months_since, g.n_buyers

-- uses: merged_orders
WITH purchases AS (
    SELECT person, date_trunc('month', timezone('UTC', order_purchase_timestamp))::DATE AS bought,
           min(bought) OVER (PARTITION BY person) AS cohort_month
    FROM merged_orders
    JOIN (SELECT customer_id, min(customer_unique_id) AS person FROM market_customers GROUP BY ALL) USING (customer_id)
    WHERE person IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, bought)::INTEGER AS months_later,
           count(*) AS order_count, count(DISTINCT person) AS buyers
    FROM purchases GROUP BY 1, 2
)
SELECT *, buyers / first(buyers) OVER (PARTITION BY cohort_month ORDER BY months_later) AS retention
FROM cells

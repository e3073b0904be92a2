-- uses: merged_orders, current_customers
WITH deliveries AS (
    SELECT customer_state, date_trunc('month', timezone('UTC', order_purchase_timestamp))::DATE AS month_start,
           (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6 AS taken,
           timezone('UTC', order_delivered_customer_date)::DATE
               > timezone('UTC', order_estimated_delivery_date)::DATE AS is_late
    FROM merged_orders
    LEFT JOIN (SELECT customer_id, min(customer_state) AS customer_state FROM current_customers GROUP BY ALL)
    USING (customer_id)
)
SELECT customer_state, month_start, count(*) AS delivered, avg(taken) AS avg_days,
       list(taken ORDER BY taken)[(9 * count(*) + 9) // 10] AS p90_days,
       count(*) FILTER (is_late) AS late, late / delivered AS late_share
FROM deliveries
WHERE taken >= 0
GROUP BY customer_state, month_start

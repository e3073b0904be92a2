-- uses: event_alerts
WITH browsing AS (SELECT user_id, count(DISTINCT event_id) AS events FROM behavior_events GROUP BY ALL),
ordering AS (
    SELECT user_id, count(DISTINCT order_id) FILTER (status = 'placed') AS placed,
           count(DISTINCT order_id) FILTER (status = 'cancelled') AS cancelled
    FROM order_events GROUP BY ALL
),
paying AS (SELECT user_id, count(DISTINCT event_id) FILTER (status = 'failed') AS failed
    FROM payment_events GROUP BY ALL),
alerting AS (
    SELECT user_id, count(*) AS alerted, sum(amount::DECIMAL(28, 2)) AS at_risk
    FROM (SELECT user_id, payment_id, max(amount) AS amount FROM event_alerts GROUP BY ALL) GROUP BY ALL
)
SELECT user_id, coalesce(events, 0) AS behavior_events, coalesce(placed, 0) AS orders_placed,
       coalesce(cancelled, 0) AS orders_cancelled, cancelled / nullif(placed, 0) AS cancel_rate,
       coalesce(failed, 0) AS failed_payments, coalesce(alerted, 0) AS alerted_payments,
       coalesce(at_risk, 0)::DOUBLE AS amount_at_risk
FROM browsing FULL JOIN ordering USING (user_id) FULL JOIN paying USING (user_id) FULL JOIN alerting USING (user_id)
WHERE user_id IS NOT NULL

WITH failing AS (
    SELECT order_id, count(DISTINCT event_id) AS failures,
           min(event_time) AS first_failed_at, max(event_time) AS last_failed_at
    FROM payment_events WHERE status = 'failed' AND order_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY order_id HAVING failures >= 2
)
SELECT *, (SELECT min(event_time) FROM payment_events AS p
           WHERE p.order_id = failing.order_id AND p.status = 'success'
               AND p.event_time >= last_failed_at) AS recovered_at
FROM failing

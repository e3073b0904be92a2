-- uses: event_alerts
WITH entries AS (
    SELECT event_time, 'behavior' AS kind, NULL::BOOLEAN AS complete, NULL::DOUBLE AS amount FROM behavior_events
    UNION ALL
    SELECT event_time, 'order', (status || quantity || product_id || category || warehouse_id) IS NOT NULL, order_total
    FROM order_events
    UNION ALL SELECT event_time, 'payment', NULL, NULL FROM payment_events
    UNION ALL SELECT event_time, 'alert', NULL, amount FROM event_alerts
)
SELECT timezone('UTC', event_time)::DATE AS event_date, count(*) FILTER (kind <> 'alert') AS published,
       count(*) FILTER (complete) AS reported_orders, count(*) FILTER (NOT complete) AS dead_orders,
       count(*) FILTER (kind = 'behavior') AS behaviors,
       coalesce(sum(amount::DECIMAL(28, 2)) FILTER (kind = 'order'), 0)::DOUBLE AS gross_revenue,
       count(*) FILTER (kind = 'alert') AS alert_count,
       coalesce(sum(if(kind = 'alert', -amount, amount)::DECIMAL(28, 2)), 0)::DOUBLE AS net_revenue
FROM entries
WHERE event_time IS NOT NULL
GROUP BY event_date
HAVING bool_or(kind IN ('behavior', 'order'))

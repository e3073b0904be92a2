WITH journeys AS (
    SELECT order_id, min(warehouse_id) AS warehouse_id,
           epoch_us(min(event_time) FILTER (status = 'placed')) AS placed_at,
           (epoch_us(min(event_time) FILTER (status = 'shipped')) - placed_at) / 3.6e9 AS to_ship,
           (epoch_us(min(event_time) FILTER (status = 'delivered')) - placed_at) / 3.6e9 AS to_deliver,
           (epoch_us(min(event_time) FILTER (status = 'cancelled')) - placed_at) / 3.6e9 AS to_cancel
    FROM order_events WHERE order_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY order_id
)
SELECT warehouse_id, count(*) AS placed, count(*) FILTER (to_ship >= 0) AS shipped,
       count(*) FILTER (to_deliver >= 0) AS delivered, count(*) FILTER (to_cancel >= 0) AS cancelled,
       avg(to_ship) FILTER (to_ship >= 0) AS avg_hours_to_ship,
       median(to_deliver) FILTER (to_deliver >= 0) AS median_hours_to_deliver
FROM journeys
WHERE placed_at IS NOT NULL
GROUP BY warehouse_id

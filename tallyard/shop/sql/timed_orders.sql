SELECT *, time_bucket(INTERVAL 10 SECONDS, event_time) AS window_start, coalesce(quantity, 1) AS units,
       (status || quantity || product_id || category || warehouse_id) IS NOT NULL AS complete
FROM order_events
WHERE event_time IS NOT NULL

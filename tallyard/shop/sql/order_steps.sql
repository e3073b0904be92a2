-- The distinct order events that have a place in an order's lifecycle.
SELECT DISTINCT * FROM order_events WHERE order_id IS NOT NULL AND event_time IS NOT NULL AND status IS NOT NULL

SELECT order_id, min(COLUMNS(* EXCLUDE (order_id)))
FROM market_orders
WHERE order_id IS NOT NULL
GROUP BY order_id

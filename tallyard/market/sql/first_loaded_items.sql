SELECT *
FROM market_order_items
QUALIFY load_date = min(load_date) OVER (PARTITION BY order_id, order_item_id)

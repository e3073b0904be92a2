-- uses: order_steps
SELECT order_id, status, user_id, product_id, warehouse_id, quantity, order_total,
       min(event_time) OVER (PARTITION BY order_id) AS first_seen, event_time AS updated_at,
       count(*) OVER (PARTITION BY order_id) AS events
FROM order_steps
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) = 1

-- uses: order_steps
SELECT event_id, order_id, event_time,
       lag(status) OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS previous_status, status
FROM order_steps
QUALIFY CASE WHEN previous_status IS NULL THEN status <> 'placed'
             ELSE previous_status || '>' || status NOT IN (
                 'placed>confirmed', 'confirmed>packed', 'packed>shipped', 'shipped>delivered', 'delivered>returned',
                 'placed>cancelled', 'confirmed>cancelled', 'packed>cancelled', 'shipped>cancelled') END

WITH paid AS (
    SELECT DISTINCT * FROM payment_events WHERE status = 'success' AND order_id IS NOT NULL AND event_time IS NOT NULL
),
placed AS (SELECT DISTINCT * FROM order_events WHERE status = 'placed')
SELECT paid.event_id AS payment_event_id, placed.event_id AS order_event_id, paid.order_id, amount, order_total,
       CASE WHEN placed.event_id IS NULL THEN 'no_order'
            WHEN paid.user_id <> placed.user_id THEN 'other_payer'
            WHEN round(amount * 100) <> round(order_total * 100) THEN 'amount_differs'
            ELSE 'matched' END AS outcome
FROM paid LEFT JOIN placed
  ON paid.order_id = placed.order_id AND abs(epoch_us(paid.event_time) - epoch_us(placed.event_time)) <= 3600000000

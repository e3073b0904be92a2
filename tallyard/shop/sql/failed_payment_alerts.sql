SELECT 'alert-' || payment_id AS alert_id, event_time AS raised_at, 'failed_payment' AS rule, 'LOW' AS severity,
       user_id, payment_id, order_id, amount, 'payment failed via ' || payment_method AS detail
FROM payment_events
WHERE status = 'failed' AND event_time IS NOT NULL
  AND (user_id || payment_id || order_id || amount || payment_method) IS NOT NULL

-- uses: log_alerts
SELECT alert_id, raised_at, rule, severity, user_id, payment_id, order_id, amount,
       count(*) OVER (PARTITION BY alert_id) - 1 AS repeats
FROM log_alerts
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY raised_at, amount DESC, rule, user_id, order_id) = 1

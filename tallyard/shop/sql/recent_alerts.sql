-- uses: event_alerts
WITH kept AS (
    SELECT *, time_bucket(INTERVAL 10 SECONDS, raised_at) AS window_start FROM event_alerts
    QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY raised_at DESC, alert_id DESC, event_id DESC) <= 3
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY raised_at, alert_id, event_id))::INTEGER AS slot,
       alert_id, raised_at, severity, rule, user_id, amount
FROM kept

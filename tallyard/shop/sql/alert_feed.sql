-- uses: event_alerts
SELECT raised_at, strftime(timezone('UTC', raised_at), '%H:%M:%S') AS time_text,
       if(severity = 'HIGH', '🔴 ', '🟠 ') || severity AS severity_text, rule, user_id,
       format('Rs.{:,}', round_even(amount, 0)::BIGINT) AS amount_text
FROM event_alerts
ORDER BY raised_at DESC

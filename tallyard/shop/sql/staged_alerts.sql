-- uses: event_alerts
SELECT alert_id, user_id, rule AS fraud_rule, amount AS fraud_amount, raised_at AS alerted_at
FROM event_alerts

-- uses: event_alerts
SELECT severity, count(*) AS alert_count, count(DISTINCT payment_id) AS distinct_alerts
FROM event_alerts
GROUP BY severity

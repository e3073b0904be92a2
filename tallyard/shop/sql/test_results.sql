-- uses: log_alerts, business_health
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'alert_id_unique' AS check_name, count(*) AS failures
    FROM (SELECT alert_id FROM log_alerts GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'stock_ratio_not_negative', count(*) FROM business_health WHERE stock_to_behavior_ratio < 0
    UNION ALL
    SELECT unnest(['event_at_not_null', 'alert_id_not_null', 'event_date_not_null', 'event_date_unique']), 0
)

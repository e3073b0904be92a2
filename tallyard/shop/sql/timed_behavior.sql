SELECT *, time_bucket(INTERVAL 10 SECONDS, event_time) AS window_start,
       (action || product_id || category || device || country) IS NOT NULL AS complete
FROM behavior_events
WHERE event_time IS NOT NULL

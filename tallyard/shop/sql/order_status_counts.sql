SELECT window_start, status, count(*) AS events,
       (row_number() OVER (PARTITION BY window_start
                           ORDER BY count(*) DESC, min(event_time), status))::INTEGER AS ranking
FROM (SELECT *, time_bucket(INTERVAL 10 SECONDS, event_time) AS window_start FROM order_events)
WHERE event_time IS NOT NULL AND status IS NOT NULL
GROUP BY window_start, status

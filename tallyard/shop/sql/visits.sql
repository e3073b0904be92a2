WITH events AS (SELECT DISTINCT * FROM behavior_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
paused AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM events
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM paused
)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end,
       (epoch_us(visit_end) - epoch_us(visit_start)) / 1e6 AS duration_seconds,
       count(*) AS events, count(*) FILTER (action = 'add_to_cart') AS cart_adds
FROM numbered
GROUP BY user_id, visit

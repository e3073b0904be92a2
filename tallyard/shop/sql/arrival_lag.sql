-- uses: log_records
SELECT topic, time_bucket(INTERVAL 1 HOUR, arrived_at) AS hour_start, count(*) AS records,
       count(*) FILTER (seconds IS NULL) AS untimed,
       count(*) FILTER (seconds > 60) AS over_minute, count(*) FILTER (seconds > 3600) AS over_hour,
       avg(seconds) AS avg_lag_seconds, max(seconds) AS max_lag_seconds
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS seconds FROM log_records)
GROUP BY 1, 2

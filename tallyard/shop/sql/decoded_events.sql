-- uses: log_records
SELECT * EXCLUDE (arrived_at, msg_value, window_start, arrival_date, is_json, readable)
FROM log_records
WHERE readable AND topic IN ('behavior', 'orders', 'payments')

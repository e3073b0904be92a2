-- uses: log_records
SELECT topic, partition_no, msg_offset, arrived_at, event_id
FROM log_records
WHERE readable
QUALIFY event_id IS NULL
     OR row_number() OVER (PARTITION BY topic, event_id ORDER BY arrived_at, partition_no, msg_offset) = 1

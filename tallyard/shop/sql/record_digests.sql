SELECT topic, partition_no, msg_offset AS source_offset, msg_offset AS target_offset, arrived_at,
       md5(msg_key) AS key_md5, md5(msg_value) AS value_md5
FROM shop_log

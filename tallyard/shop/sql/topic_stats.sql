SELECT ['partition', 'topic', NULL, 'all'][grouping(topic, partition_no) + 1] AS scope, topic, partition_no,
       count(*) AS records, 100 * count(*) / (SELECT nullif(count(*), 0) FROM shop_log) AS share_pct,
       coalesce(count(*) * 1e6 / nullif(epoch_us(max(arrived_at)) - epoch_us(min(arrived_at)), 0), 0)
           AS records_per_second
FROM shop_log
GROUP BY ROLLUP (topic, partition_no)

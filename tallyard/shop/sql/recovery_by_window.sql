-- uses: job_records
WITH refused AS (SELECT job, topic, partition_no, msg_offset, window_start FROM job_records WHERE NOT accepted),
mend_texts AS (SELECT *, try(decode(msg_value)) AS text FROM shop_mends),
mend_documents AS (SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS doc FROM mend_texts),
mends AS (
    SELECT *, [k FOR k IN json_keys(doc) IF json_type(doc -> k) = 'VARCHAR'] AS strings,
           [k FOR k IN json_keys(doc) IF json_type(doc -> k) IN ('BIGINT', 'UBIGINT', 'DOUBLE')] AS numbers,
           [k FOR k IN json_keys(doc) IF json_type(doc -> k) LIKE '%BIGINT'] AS integers
    FROM mend_documents WHERE json_type(doc) = 'OBJECT'
),
recovered AS (
    SELECT refused.*, doc
    FROM refused JOIN mends ON (topic, partition_no, msg_offset) = (source_topic, source_partition, source_offset)
    WHERE CASE WHEN topic = 'behavior' THEN strings @> ['action', 'product_id', 'category', 'device', 'country']
               WHEN job = 'analytics' THEN strings @> ['status'] AND numbers @> ['order_total']
               WHEN job = 'inventory'
                   THEN strings @> ['status', 'product_id', 'category', 'warehouse_id'] AND integers @> ['quantity']
               WHEN topic = 'payments' AND (doc ->> 'status') IN ('initiated', 'success')
                   THEN strings @> ['user_id', 'payment_id', 'order_id'] AND numbers @> ['amount']
                        AND integers @> ['account_age_days']
               ELSE strings @> ['status'] END
    QUALIFY row_number() OVER (PARTITION BY job, topic, partition_no, msg_offset ORDER BY mended_at, mend_id) = 1
),
outcomes AS (
    SELECT job, window_start, if(accepted, 'processed', 'refused') AS outcome, accepted AS taken,
           topic, status, order_total, quantity, amount, account_age_days
    FROM job_records
    UNION ALL
    SELECT job, window_start, 'recovered', true, topic, doc ->> 'status', try_cast(doc ->> 'order_total' AS DOUBLE),
           try_cast(doc ->> 'quantity' AS INTEGER), try_cast(doc ->> 'amount' AS DOUBLE),
           try_cast(doc ->> 'account_age_days' AS INTEGER)
    FROM recovered
)
SELECT job, window_start, count(*) FILTER (outcome = 'processed') AS processed,
       count(*) FILTER (outcome = 'recovered') AS recovered,
       count(*) FILTER (outcome = 'refused') - count(*) FILTER (outcome = 'recovered') AS still_dead,
       coalesce(sum(order_total::DECIMAL(28, 2)) FILTER (taken AND job = 'analytics' AND topic = 'orders'), 0)::DOUBLE
           AS revenue,
       coalesce(sum(quantity) FILTER (taken AND job = 'inventory'), 0)::BIGINT AS units,
       count(*) FILTER (taken AND topic = 'payments' AND status IN ('initiated', 'success')
                        AND (amount > 200000 OR amount > 50000 AND account_age_days < 7)) AS alerts
FROM outcomes
GROUP BY job, window_start

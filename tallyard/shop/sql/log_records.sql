-- Every record of the log, with its fields where they have the right JSON type.
WITH texts AS (SELECT *, try(decode(msg_value)) AS text FROM shop_log),
documents AS (SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS doc FROM texts)
SELECT topic, partition_no, msg_offset, arrived_at, msg_value,
       time_bucket(INTERVAL 10 SECONDS, arrived_at) AS window_start,
       timezone('UTC', arrived_at)::DATE AS arrival_date,
       doc IS NOT NULL AS is_json,
       coalesce(json_type(doc) = 'OBJECT', false) AS readable,
       try_cast(regexp_extract(doc ->> '$.timestamp', '^[0-9-]{10}T[0-9:.]+(Z|[+-][0-9:]+)$') AS TIMESTAMPTZ)
           AS event_time,
       CASE WHEN json_type(doc, '$.event_id') = 'VARCHAR' THEN doc ->> '$.event_id' END AS event_id,
       CASE WHEN json_type(doc, '$.user_id') = 'VARCHAR' THEN doc ->> '$.user_id' END AS user_id,
       CASE WHEN json_type(doc, '$.action') = 'VARCHAR' THEN doc ->> '$.action' END AS action,
       CASE WHEN json_type(doc, '$.product_id') = 'VARCHAR' THEN doc ->> '$.product_id' END AS product_id,
       CASE WHEN json_type(doc, '$.category') = 'VARCHAR' THEN doc ->> '$.category' END AS category,
       CASE WHEN json_type(doc, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.price')::DOUBLE END AS price,
       CASE WHEN json_type(doc, '$.device') = 'VARCHAR' THEN doc ->> '$.device' END AS device,
       CASE WHEN json_type(doc, '$.country') = 'VARCHAR' THEN doc ->> '$.country' END AS country,
       CASE WHEN json_type(doc, '$.session_id') = 'VARCHAR' THEN doc ->> '$.session_id' END AS session_id,
       CASE WHEN json_type(doc, '$.order_id') = 'VARCHAR' THEN doc ->> '$.order_id' END AS order_id,
       CASE WHEN json_type(doc, '$.quantity') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.quantity' AS INTEGER) END AS quantity,
       CASE WHEN json_type(doc, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.unit_price')::DOUBLE END AS unit_price,
       CASE WHEN json_type(doc, '$.order_total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.order_total')::DOUBLE END AS order_total,
       CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status,
       CASE WHEN json_type(doc, '$.warehouse_id') = 'VARCHAR' THEN doc ->> '$.warehouse_id' END AS warehouse_id,
       CASE WHEN json_type(doc, '$.payment_id') = 'VARCHAR' THEN doc ->> '$.payment_id' END AS payment_id,
       CASE WHEN json_type(doc, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.amount')::DOUBLE END AS amount,
       CASE WHEN json_type(doc, '$.currency') = 'VARCHAR' THEN doc ->> '$.currency' END AS currency,
       CASE WHEN json_type(doc, '$.payment_method') = 'VARCHAR' THEN doc ->> '$.payment_method' END AS payment_method,
       CASE WHEN json_type(doc, '$.account_age_days') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.account_age_days' AS INTEGER) END AS account_age_days
FROM documents

-- The readable records of the log, with the fields that both topics have.
WITH texts AS (SELECT *, try(decode(msg_value)) AS text FROM league_log),
documents AS (SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS doc FROM texts)
SELECT topic, partition_no, msg_offset, arrived_at, doc,
       CASE WHEN json_type(doc, '$.competition_code') = 'VARCHAR' THEN doc ->> '$.competition_code' END AS league_code,
       CASE WHEN json_type(doc, '$.season_year') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.season_year' AS INTEGER) END AS season_year,
       try_cast(regexp_extract(doc ->> '$.ingestion_timestamp', '^[0-9-]{10}T[0-9:.]+(Z|[+-][0-9:]+)$') AS TIMESTAMPTZ)
           AS ingested_at
FROM documents
WHERE json_type(doc) = 'OBJECT'

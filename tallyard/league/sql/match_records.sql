-- uses: log_documents
SELECT * EXCLUDE (topic, doc),
       CASE WHEN json_type(doc, '$.id') LIKE '%BIGINT' THEN try_cast(doc ->> '$.id' AS BIGINT) END AS match_id,
       try_cast(regexp_extract(doc ->> '$.utcDate', '^[0-9-]{10}T[0-9:.]+(Z|[+-][0-9:]+)$') AS TIMESTAMPTZ)
           AS match_date,
       CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status,
       CASE WHEN json_type(doc, '$.home_team') = 'VARCHAR' THEN doc ->> '$.home_team' END AS home_team,
       CASE WHEN json_type(doc, '$.away_team') = 'VARCHAR' THEN doc ->> '$.away_team' END AS away_team,
       CASE WHEN json_type(doc, '$.home_score') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.home_score' AS INTEGER) END AS home_score,
       CASE WHEN json_type(doc, '$.away_score') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.away_score' AS INTEGER) END AS away_score
FROM log_documents
WHERE topic = 'matches'

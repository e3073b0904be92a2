-- uses: listed_matches
SELECT poll_id, competition_code,
       CASE WHEN json_type(m, '$.id') LIKE '%BIGINT' THEN try_cast(m ->> '$.id' AS BIGINT) END AS match_id,
       CASE WHEN json_type(m, '$.utcDate') = 'VARCHAR' THEN m ->> '$.utcDate' END AS utc_date
FROM listed_matches
WHERE competition_code IN ('PL', 'CL', 'BL1', 'SA', 'PD') AND season_year = 2024
  AND upper(m ->> '$.status') = 'FINISHED' AND match_id <> 0

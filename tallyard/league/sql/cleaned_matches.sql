-- uses: listed_matches
WITH scored AS (
    SELECT *, [coalesce(CASE json_type(goals)
                            WHEN 'BOOLEAN' THEN ((goals ->> '$') = 'true')::INTEGER
                            WHEN 'VARCHAR' THEN try_cast(regexp_extract(goals ->> '$', '^ *[+-]?[0-9]+ *$') AS INTEGER)
                            ELSE try_cast(trunc(try_cast(goals ->> '$' AS DOUBLE)) AS INTEGER) END, 0)
               FOR goals IN json_extract(m, ['$.score.fullTime.home', '$.score.fullTime.away'])] AS scores
    FROM listed_matches
)
SELECT poll_id, CASE WHEN json_type(m, '$.id') LIKE '%BIGINT' THEN try_cast(m ->> '$.id' AS BIGINT) END AS match_id,
       competition_code, season_year, m ->> '$.utcDate' AS utc_date,
       coalesce(nullif(upper(m ->> '$.status'), ''), 'UNKNOWN') AS status,
       try_cast(m ->> '$.matchday' AS INTEGER) AS matchday,
       coalesce(m ->> '$.homeTeam.name', 'Unknown') AS home_team,
       coalesce(m ->> '$.awayTeam.name', 'Unknown') AS away_team,
       scores[1] AS home_score, scores[2] AS away_score, fetched_at AS ingested_at
FROM scored
WHERE match_id <> 0 AND json_type(m, '$.utcDate') = 'VARCHAR' AND json_type(m, '$.status') = 'VARCHAR'
  AND coalesce(json_type(m, '$.matchday'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
  AND list_has_all(['OBJECT'], json_type(m, ['$.score', '$.score.fullTime', '$.homeTeam', '$.awayTeam']))
  AND list_has_all(['VARCHAR'], json_type(m, ['$.homeTeam.name', '$.awayTeam.name']))

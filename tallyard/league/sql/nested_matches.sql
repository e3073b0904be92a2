-- uses: listed_matches
SELECT poll_id, CASE WHEN json_type(m, '$.id') LIKE '%BIGINT' THEN try_cast(m ->> '$.id' AS BIGINT) END AS match_id,
       competition_code AS league_code, season_year,
       try_cast(regexp_extract(m ->> '$.utcDate', '^[0-9-]{10}T[0-9:.]+(Z|[+-][0-9:]+)$') AS TIMESTAMPTZ) AS match_date,
       CASE WHEN json_type(m, '$.status') = 'VARCHAR' THEN m ->> '$.status' END AS match_status,
       CASE WHEN json_type(m, '$.homeTeam.id') LIKE '%BIGINT'
            THEN try_cast(m ->> '$.homeTeam.id' AS BIGINT) END AS home_team_id,
       CASE WHEN json_type(m, '$.homeTeam.name') = 'VARCHAR' THEN m ->> '$.homeTeam.name' END AS home_team,
       CASE WHEN json_type(m, '$.awayTeam.id') LIKE '%BIGINT'
            THEN try_cast(m ->> '$.awayTeam.id' AS BIGINT) END AS away_team_id,
       CASE WHEN json_type(m, '$.awayTeam.name') = 'VARCHAR' THEN m ->> '$.awayTeam.name' END AS away_team,
       CASE WHEN json_type(m, '$.score.fullTime.home') LIKE '%BIGINT'
            THEN try_cast(m ->> '$.score.fullTime.home' AS INTEGER) END AS home_score,
       CASE WHEN json_type(m, '$.score.fullTime.away') LIKE '%BIGINT'
            THEN try_cast(m ->> '$.score.fullTime.away' AS INTEGER) END AS away_score,
       home_score - away_score AS score_diff,
       CASE WHEN score_diff > 0 THEN 'HOME_WIN' WHEN score_diff < 0 THEN 'AWAY_WIN' ELSE 'DRAW' END AS match_result,
       fetched_at AS loaded_at
FROM listed_matches

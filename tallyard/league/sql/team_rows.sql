-- uses: log_documents
WITH listed AS (
    SELECT *, unnest(doc -> '$.table[*]') AS t, generate_subscripts(doc -> '$.table[*]', 1) AS place
    FROM log_documents WHERE topic = 'STANDINGS'
)
SELECT arrived_at, partition_no, msg_offset, place::INTEGER AS row_no, league_code, season_year, ingested_at,
       CASE WHEN json_type(t, '$.team_id') LIKE '%BIGINT' THEN try_cast(t ->> '$.team_id' AS BIGINT) END AS team_id,
       CASE WHEN json_type(t, '$.team_name') = 'VARCHAR' THEN t ->> '$.team_name' END AS team_name,
       CASE WHEN json_type(t, '$.position') LIKE '%BIGINT' THEN try_cast(t ->> '$.position' AS INTEGER) END AS position,
       CASE WHEN json_type(t, '$.playedGames') LIKE '%BIGINT'
            THEN try_cast(t ->> '$.playedGames' AS INTEGER) END AS played,
       CASE WHEN json_type(t, '$.won') LIKE '%BIGINT' THEN try_cast(t ->> '$.won' AS INTEGER) END AS won,
       CASE WHEN json_type(t, '$.draw') LIKE '%BIGINT' THEN try_cast(t ->> '$.draw' AS INTEGER) END AS draw,
       CASE WHEN json_type(t, '$.lost') LIKE '%BIGINT' THEN try_cast(t ->> '$.lost' AS INTEGER) END AS lost,
       CASE WHEN json_type(t, '$.points') LIKE '%BIGINT' THEN try_cast(t ->> '$.points' AS INTEGER) END AS points,
       CASE WHEN json_type(t, '$.goalsFor') LIKE '%BIGINT'
            THEN try_cast(t ->> '$.goalsFor' AS INTEGER) END AS goals_for,
       CASE WHEN json_type(t, '$.goalsAgainst') LIKE '%BIGINT'
            THEN try_cast(t ->> '$.goalsAgainst' AS INTEGER) END AS goals_against,
       CASE WHEN json_type(t, '$.goalDifference') LIKE '%BIGINT'
            THEN try_cast(t ->> '$.goalDifference' AS INTEGER) END AS goal_diff
FROM listed

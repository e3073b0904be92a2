-- uses: poll_bodies
WITH shaped AS (
    SELECT *, body -> '$.standings[0].table[*]' AS listed FROM poll_bodies
    WHERE endpoint = 'standings' AND json_type(body, '$.filters') = 'OBJECT'
      AND (NOT json_exists(body, '$.filters.season') OR regexp_full_match(body ->> '$.filters.season', '[0-9]+'))
      AND json_type(body, '$.standings[0].type') = 'VARCHAR' AND json_type(body, '$.standings[0].table') = 'ARRAY'
),
cleaned AS (
    SELECT *,
           [json_extract(t, ['$.points', '$.position', '$.team.id', '$.playedGames', '$.won', '$.draw', '$.lost',
                             '$.goalsFor', '$.goalsAgainst', '$.goalDifference']) FOR t IN listed] AS figures,
           [if((t ->> '$.team.name') = '', 'Unknown Team',
               regexp_replace(t ->> '$.team.name', '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'))
            FOR t IN listed IF json_type(t, '$.team.name') = 'VARCHAR'] AS team_list
    FROM shaped
)
SELECT poll_id, competition_code, fetched_at, coalesce((body ->> '$.filters.season')::INTEGER, 2024) AS season_year,
       coalesce(nullif(regexp_extract(upper(body ->> '$.standings[0].type'), '^(HOME|AWAY)$'), ''), 'TOTAL')
           AS table_type,
       len(listed)::INTEGER AS teams, coalesce(list_sum([f[1]::BIGINT FOR f IN figures]), 0)::BIGINT AS total_points,
       coalesce(array_to_string(team_list, '|'), '') AS team_names
FROM cleaned
WHERE len(team_list) = len(listed)
  AND len([f FOR f IN flatten(figures) IF json_type(f) LIKE '%BIGINT']) = 10 * len(listed)
QUALIFY (figures, team_list) IS DISTINCT FROM
        lag((figures, team_list)) OVER (PARTITION BY competition_code ORDER BY fetched_at, poll_id)

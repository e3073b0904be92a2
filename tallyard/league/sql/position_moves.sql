-- uses: team_rows
WITH positions AS (
    SELECT * FROM team_rows WHERE (league_code || season_year || ingested_at || team_id || position) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY partition_no, msg_offset, team_id ORDER BY row_no) = 1
),
steps AS (
    SELECT *, lag(position) OVER history AS from_position, row_number() OVER history AS step FROM positions
    WINDOW history AS (PARTITION BY league_code, season_year, team_id
                       ORDER BY ingested_at, arrived_at, partition_no, msg_offset)
)
SELECT league_code, season_year, team_id,
       (row_number() OVER (PARTITION BY league_code, season_year, team_id ORDER BY step))::INTEGER AS move_no,
       ingested_at AS moved_at, from_position, position AS to_position, from_position - position AS places_gained
FROM steps
WHERE from_position <> position

-- uses: team_results, current_team_rows
WITH by_results AS (
    SELECT league_code, season_year, team_name, count(*) AS result_played, sum(points)::BIGINT AS result_points
    FROM team_results GROUP BY ALL
),
by_table AS (
    SELECT * FROM current_team_rows WHERE team_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league_code, season_year, team_name ORDER BY row_no) = 1
)
SELECT league_code, season_year, team_name, result_played, result_points, played AS table_played,
       points AS table_points,
       CASE WHEN row_no IS NULL THEN 'results_only' WHEN result_played IS NULL THEN 'table_only'
            WHEN played = result_played AND points = result_points THEN 'agree' ELSE 'differ' END AS verdict
FROM by_results FULL JOIN by_table USING (league_code, season_year, team_name)

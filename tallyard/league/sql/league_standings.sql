-- uses: current_team_rows
SELECT team_name, league_code, season_year, points, position, played, goal_diff,
       CASE WHEN position = 1 THEN 'League Leader' WHEN position <= 4 THEN 'Champions League Spot'
            WHEN position >= 18 THEN 'Relegation Zone' ELSE 'Mid-Table' END AS league_status
FROM current_team_rows
ORDER BY league_code, position NULLS FIRST

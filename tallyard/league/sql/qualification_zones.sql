-- uses: team_rows
SELECT league_code, season_year, ingested_at, team_name, position, points, played, won, draw AS drawn, lost,
       goals_for, goals_against, goals_for - goals_against AS goal_diff,
       CASE WHEN position = 1 THEN 'League Leader' WHEN position <= 4 THEN 'Champions League Spot'
            WHEN position = 5 THEN 'Europa League Spot'
            WHEN position >= max(position) OVER (PARTITION BY league_code) - 3 THEN 'Relegation Zone'
            ELSE 'Mid-Table' END AS qualification_status
FROM team_rows
ORDER BY league_code NULLS FIRST, season_year NULLS FIRST, position NULLS FIRST

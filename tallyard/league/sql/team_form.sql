-- uses: team_results
SELECT match_id, side, league_code, season_year, team_name, match_date, result,
       (sum(points) OVER season)::BIGINT AS points_so_far, string_agg(result, '') OVER (season ROWS 4 PRECEDING) AS form
FROM team_results
WHERE match_date IS NOT NULL
WINDOW season AS (PARTITION BY league_code, season_year, team_name ORDER BY match_date, match_id, side)

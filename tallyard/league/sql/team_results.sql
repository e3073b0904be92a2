-- Each complete finished match, once from each side.
-- uses: current_matches
SELECT *, ['L', 'D', 'W'][sign(margin) + 2] AS result, [0, 1, 3][sign(margin) + 2] AS points
FROM (
    SELECT match_id, league_code, season_year, match_date, unnest(['HOME', 'AWAY']) AS side,
           unnest([home_team, away_team]) AS team_name, unnest([away_team, home_team]) AS opponent,
           unnest([home_score - away_score, away_score - home_score]) AS margin
    FROM current_matches
    WHERE status = 'FINISHED'
      AND (league_code || season_year || home_team || away_team || home_score || away_score) IS NOT NULL
)

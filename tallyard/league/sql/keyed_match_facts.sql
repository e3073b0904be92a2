-- uses: nested_matches, dim_teams
WITH team_keys AS (SELECT DISTINCT team_pk, team_id, league_code FROM dim_teams)
SELECT poll_id, match_id, match_date, m.league_code, home.team_pk AS home_team_pk, away.team_pk AS away_team_pk,
       home_score, away_score, score_diff, match_result, loaded_at AS processed_at
FROM nested_matches AS m
LEFT JOIN team_keys AS home ON home.team_id = m.home_team_id AND home.league_code = m.league_code
LEFT JOIN team_keys AS away ON away.team_id = m.away_team_id AND away.league_code = m.league_code

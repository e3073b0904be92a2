-- uses: team_rows
SELECT DISTINCT md5(coalesce(team_id::VARCHAR, '_null_') || '-' || coalesce(league_code, '_null_')) AS team_pk,
       team_id, team_name, league_code
FROM team_rows

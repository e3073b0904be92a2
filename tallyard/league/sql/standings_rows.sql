-- uses: team_rows
SELECT * EXCLUDE (arrived_at) FROM team_rows

-- uses: team_rows
SELECT partition_no, msg_offset, row_no, league_code, team_id, played, won, draw, lost
FROM team_rows
WHERE won + draw + lost <> played

-- uses: match_records
SELECT partition_no, msg_offset, match_id, league_code, season_year, match_date, status AS match_status,
       home_team, away_team, home_score, away_score, home_score + away_score AS total_goals,
       CASE sign(home_score - away_score) WHEN 1 THEN 'HOME_WIN' WHEN -1
            THEN 'AWAY_WIN' ELSE 'DRAW' END AS match_result,
       CASE sign(home_score - away_score) WHEN 1 THEN 3 WHEN 0 THEN 1 ELSE 0 END AS home_points_earned
FROM match_records

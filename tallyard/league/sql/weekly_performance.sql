-- uses: current_matches
SELECT date_trunc('week', timezone('UTC', match_date))::DATE AS week_start, home_team AS team_name,
       count(*) AS matches_played,
       sum(CASE WHEN home_score > away_score THEN 3 WHEN home_score < away_score THEN 0 ELSE 1 END)::BIGINT AS points,
       sum(home_score)::BIGINT AS goals_scored, sum(away_score)::BIGINT AS goals_conceded,
       goals_scored - goals_conceded AS goal_diff, avg(home_score) AS avg_goals_scored,
       avg(away_score) AS avg_goals_conceded, round(10000 * points / (3 * matches_played)) / 100 AS points_per_game_pct
FROM current_matches
WHERE status = 'FINISHED' AND match_date IS NOT NULL
GROUP BY 1, 2
ORDER BY week_start DESC, points DESC

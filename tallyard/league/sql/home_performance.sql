-- uses: current_matches
SELECT home_team AS team, count(*) AS total_matches, avg(home_score + away_score) AS avg_goals_per_game,
       count(*) FILTER (home_score > away_score) AS total_home_wins
FROM current_matches
WHERE status = 'FINISHED'
GROUP BY home_team
ORDER BY avg_goals_per_game DESC

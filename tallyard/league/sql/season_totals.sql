-- uses: cleaned_matches
WITH kept AS (
    SELECT * FROM cleaned_matches WHERE status = 'FINISHED'
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC, home_score DESC, away_score DESC,
                                                              competition_code DESC, season_year DESC) = 1
)
SELECT competition_code, season_year, count(*) AS matches, sum(home_score + away_score)::BIGINT AS total_goals,
       count(*) FILTER (home_score > away_score) AS home_wins, count(*) FILTER (home_score = away_score) AS draws,
       count(*) FILTER (home_score < away_score) AS away_wins
FROM kept
GROUP BY ALL

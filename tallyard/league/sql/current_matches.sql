-- uses: match_records
SELECT match_id, league_code, season_year, match_date, status, home_team, away_team, home_score, away_score, ingested_at
FROM match_records
WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id
                           ORDER BY ingested_at DESC NULLS LAST, arrived_at DESC, partition_no DESC,
                           msg_offset DESC) = 1

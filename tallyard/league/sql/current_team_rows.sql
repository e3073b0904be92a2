-- uses: team_rows
SELECT *
FROM team_rows
WHERE league_code IS NOT NULL AND season_year IS NOT NULL
QUALIFY rank() OVER (PARTITION BY league_code, season_year
                     ORDER BY ingested_at DESC NULLS LAST, arrived_at DESC, partition_no DESC, msg_offset DESC) = 1

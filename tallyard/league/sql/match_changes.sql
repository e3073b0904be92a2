-- uses: match_records
WITH fresh AS (
    SELECT * FROM match_records WHERE match_id <> 0
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY match_id ORDER BY arrived_at, partition_no, msg_offset)
)
SELECT partition_no, msg_offset, match_id, ingested_at, status, home_score, away_score
FROM fresh
QUALIFY (status, home_score, away_score) IS DISTINCT FROM
        lag((status, home_score, away_score)) OVER (PARTITION BY match_id ORDER BY arrived_at, partition_no, msg_offset)

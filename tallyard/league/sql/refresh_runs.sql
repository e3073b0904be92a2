-- uses: match_records, team_rows
WITH runs AS (
    SELECT run_date, timezone('UTC', run_date::TIMESTAMP) AS cut, lag(run_date) OVER (ORDER BY run_date) AS previous,
           timezone('UTC', run_date - INTERVAL 3 MONTHS) AS since
    FROM (SELECT DISTINCT (date_trunc('quarter', timezone('UTC', arrived_at)) + INTERVAL 3 MONTHS)::DATE AS run_date
          FROM league_log)
),
facts AS (
    SELECT run_date AS as_of, match_id, partition_no || ':' || msg_offset AS record, home_score + away_score AS goals
    FROM runs JOIN match_records ON arrived_at < cut AND match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, match_id ORDER BY ingested_at DESC NULLS LAST, arrived_at DESC,
                               partition_no DESC, msg_offset DESC) = 1 AND status = 'FINISHED'
),
stayers AS (
    SELECT run_date AS as_of, new.record <> old.record AS updated
    FROM runs JOIN facts AS new ON new.as_of = run_date
    JOIN facts AS old ON old.as_of = previous AND old.match_id = new.match_id
),
teams AS (
    SELECT min(arrived_at) AS first_seen FROM team_rows WHERE team_id IS NOT NULL
    GROUP BY team_id, team_name, league_code
)
SELECT run_date, (SELECT count(*) FROM log_documents WHERE arrived_at >= since AND arrived_at < cut) AS documents,
       (SELECT count(*) FROM facts WHERE as_of = run_date) - (SELECT count(*) FROM stayers WHERE as_of = run_date)
           AS matches_added,
       (SELECT count(*) FROM stayers WHERE as_of = run_date AND updated) AS matches_updated,
       (SELECT count(*) FROM facts WHERE as_of = previous) - (SELECT count(*) FROM stayers WHERE as_of = run_date)
           AS matches_removed,
       (SELECT count(*) FROM facts WHERE as_of = run_date) AS matches,
       (SELECT coalesce(sum(goals), 0)::BIGINT FROM facts WHERE as_of = run_date) AS total_goals,
       (SELECT count(*) FROM teams WHERE first_seen >= since AND first_seen < cut) AS teams_created
FROM runs

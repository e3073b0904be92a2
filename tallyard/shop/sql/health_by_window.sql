-- uses: log_records, job_records
WITH grid AS (
    SELECT timezone('UTC', arrival_date::TIMESTAMP + to_seconds(step * 10)) AS window_start
    FROM (SELECT DISTINCT arrival_date FROM log_records), range(8640) AS steps(step)
),
tallies AS (
    SELECT job, window_start, count(*) FILTER (accepted) AS processed, count(*) FILTER (NOT accepted) AS errors
    FROM (SELECT * FROM grid, (VALUES ('analytics'), ('fraud'), ('inventory')) AS jobs(job))
    LEFT JOIN job_records USING (job, window_start)
    WHERE window_start BETWEEN (SELECT min(window_start) FROM log_records)
                           AND (SELECT max(window_start) FROM log_records)
    GROUP BY ALL
)
SELECT *, (sum(processed) OVER so_far)::BIGINT AS total_processed, (sum(errors) OVER so_far)::BIGINT AS total_errors,
       sum(errors) OVER so_far = 0 AS healthy
FROM tallies
WINDOW so_far AS (PARTITION BY job ORDER BY window_start)

-- uses: job_records
SELECT job, count(*) FILTER (accepted) AS processed, count(*) FILTER (NOT accepted) AS errors, errors = 0 AS healthy
FROM (VALUES ('analytics'), ('fraud'), ('inventory')) AS jobs(job) LEFT JOIN job_records USING (job)
GROUP BY job

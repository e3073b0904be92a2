-- uses: poll_bodies
SELECT competition_code, endpoint, count(*) AS polls, count(*) FILTER (good IS NOT TRUE) AS failed_polls,
       max(fetched_at) FILTER (good) AS last_good_at,
       ((SELECT epoch_us(max(fetched_at)) FROM league_payloads) - epoch_us(last_good_at)) / 3.6e9 AS age_hours
FROM (SELECT *, json_type(body, '$.' || endpoint) = 'ARRAY' AS good FROM poll_bodies)
GROUP BY competition_code, endpoint

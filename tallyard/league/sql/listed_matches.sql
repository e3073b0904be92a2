-- uses: poll_bodies
SELECT *
FROM (SELECT * EXCLUDE (body), unnest(body -> '$.matches[*]') AS m FROM poll_bodies WHERE endpoint = 'matches')
WHERE json_type(m) = 'OBJECT'

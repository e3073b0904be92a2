-- uses: nested_matches, team_rows
SELECT if(match_id IS NULL, 'match_id_not_null', 'match_id_unique') AS check_name, match_id AS bad_value,
       count(*) AS row_count
FROM nested_matches GROUP BY match_id HAVING match_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'home_team_known', home_team_id, count(*)
FROM nested_matches ANTI JOIN team_rows ON team_id = home_team_id
WHERE home_team_id IS NOT NULL
GROUP BY home_team_id

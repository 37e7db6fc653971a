SELECT team_id, raw_name, $clean(raw_name) AS clean_name, count(*) AS entries
FROM (SELECT team_id, coalesce(project, '') AS raw_name FROM time_entries)
GROUP BY team_id, raw_name

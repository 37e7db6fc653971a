SELECT team_id, project, is_active IS NOT NULL AS is_listed, count(*) AS entries, count(DISTINCT worker_id) AS workers
FROM judged_entries
LEFT JOIN project_catalog USING (team_id, project)
WHERE verdict NOT IN ('keyword', 'summary') AND is_active IS NOT true
GROUP BY 1, 2, 3

SELECT
    team_id, project, map_to,
    (SELECT count(*) FROM judged_entries e WHERE e.team_id = c.team_id AND e.clean_name = c.project) AS typed_entries
FROM project_catalog c
WHERE is_active AND NOT EXISTS (
    SELECT 1
    FROM judged_entries e
    WHERE e.team_id = c.team_id AND e.project = c.project AND verdict NOT IN ('keyword', 'summary')
)

WITH renames AS (
    SELECT team_id, $clean(old_name) AS name, arg_max($clean(new_name), row_id) AS target
    FROM project_renames
    WHERE $clean(old_name) <> '' AND $clean(new_name) <> ''
    GROUP BY 1, 2
)
SELECT * FROM renames
UNION ALL
SELECT team_id, project, map_to
FROM project_catalog c
ANTI JOIN renames r ON r.team_id = c.team_id AND r.name = c.project

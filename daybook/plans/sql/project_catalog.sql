SELECT
    team_id,
    $clean(r.project) AS project,
    arg_max(if(r.map_to <> '', $clean(r.map_to), $clean(r.project)), row_id) AS map_to,
    bool_or(coalesce(lower(active), '') IN ('yes', 'true', '1', '1.0', 'כן', 'פעיל')) AS is_active,
    count(*) AS source_rows
FROM project_rows r
WHERE r.project IS NOT NULL
GROUP BY 1, 2

SELECT team_id, place, bool_or(home) AS is_home, count(*) FILTER (NOT home) AS projects
FROM (
    SELECT team_id, $trim(map_to) AS place, false AS home FROM project_catalog
    UNION ALL
    SELECT team_id, $trim(content), true FROM last_settings WHERE name = 'Home_Location'
)
WHERE place <> ''
GROUP BY 1, 2

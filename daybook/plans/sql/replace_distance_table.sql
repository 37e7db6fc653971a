SELECT team_id, row_id, origin, dest, km_text, true AS is_imported FROM distance_imports
UNION ALL
SELECT team_id, row_id, origin, dest, km_text, false
FROM distance_rows
WHERE team_id NOT IN (SELECT team_id FROM distance_imports)

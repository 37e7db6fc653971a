SELECT team_id, origin, dest, metres / 1000 AS km, row_id FROM known_distances WHERE NOT is_import

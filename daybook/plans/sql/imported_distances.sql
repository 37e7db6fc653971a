SELECT team_id, origin, dest, metres FROM known_distances WHERE is_import

SELECT
    team_id, origin AS place_a, dest AS place_b, stored_rows,
    min_metres / 1000 AS min_km,
    max_metres / 1000 AS max_km,
    metres / 1000 AS km,
    metres = 0 AND max_metres > 0 AS is_erased
FROM known_distances
WHERE NOT is_import AND origin < dest AND min_metres <> max_metres

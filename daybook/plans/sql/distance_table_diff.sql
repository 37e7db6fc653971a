SELECT
    team_id, origin AS place_a, dest AS place_b,
    CASE WHEN s.metres IS NULL THEN 'added' WHEN i.metres IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    s.metres / 1000 AS old_km,
    i.metres / 1000 AS new_km
FROM stored_distances s
FULL JOIN imported_distances i USING (team_id, origin, dest)
WHERE origin < dest
    AND s.metres IS DISTINCT FROM i.metres
    AND team_id IN (SELECT team_id FROM distance_imports)

SELECT
    team_id, origin, dest,
    coalesce(metres, 0) / 1000 AS km,
    metres IS NULL AS is_placeholder,
    coalesce(metres, 0) * legs / 1000 AS recovered_km
FROM missing_pairs
LEFT JOIN imported_distances USING (team_id, origin, dest)
WHERE origin <> '' AND dest <> ''

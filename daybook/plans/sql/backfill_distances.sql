SELECT team_id, origin, dest, coalesce(metres, 0) / 1000 AS km, metres IS NULL AS is_placeholder
FROM (
    SELECT team_id, $clean(origin) AS origin, $clean(dest) AS dest FROM pair_requests
    EXCEPT
    SELECT team_id, $clean(origin), $clean(dest) FROM distance_rows
)
LEFT JOIN stored_distances USING (team_id, origin, dest)
WHERE origin <> '' AND dest <> '' AND origin <> dest

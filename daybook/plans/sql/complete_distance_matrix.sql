SELECT *, 0::DOUBLE AS km, true AS is_placeholder
FROM (
    SELECT team_id, a.place AS origin, b.place AS dest
    FROM team_locations a
    JOIN team_locations b USING (team_id)
    WHERE a.place <> b.place
    EXCEPT
    SELECT team_id, $clean(origin), $clean(dest) FROM distance_rows
)

SELECT
    team_id, worker_id, work_month,
    sum(l.metres) / 1000 AS old_km,
    sum(coalesce(i.metres, 0)) / 1000 AS new_km,
    sum(coalesce(i.metres, 0) - l.metres) / 1000 AS km_change,
    count(*) FILTER (is_missing) AS old_missing,
    count(*) - count(i.metres) AS new_missing,
    count(*) FILTER (coalesce(i.metres, 0) <> l.metres) AS changed_legs
FROM driven_legs l
LEFT JOIN imported_distances i USING (team_id, origin, dest)
WHERE team_id IN (SELECT team_id FROM distance_imports)
GROUP BY 1, 2, 3

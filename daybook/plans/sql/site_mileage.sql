SELECT
    team_id, work_month,
    if(dest = home, origin, dest) AS place,
    count(*) FILTER (dest <> home) AS visits,
    count(*) AS legs,
    count(*) FILTER (is_missing) AS missing_legs,
    count(DISTINCT worker_id) AS workers,
    sum(metres) / 1000 AS km
FROM driven_legs
JOIN worker_settings USING (team_id, worker_id)
GROUP BY 1, 2, 3

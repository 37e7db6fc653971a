SELECT
    team_id,
    (row_number() OVER (PARTITION BY team_id ORDER BY count(*) DESC, route))::INT AS route_rank,
    route,
    count(*) AS work_days,
    count(DISTINCT worker_id) AS workers,
    sum(metres) / 1000 AS total_km
FROM worked_days
WHERE legs > 0
GROUP BY team_id, route
QUALIFY route_rank <= 5

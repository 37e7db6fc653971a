SELECT
    team_id, worker_id, work_date, 0 AS step_no, entries - points AS skipped, points, route,
    NULL AS origin, NULL AS dest, NULL AS leg_km, 0::DOUBLE AS running_km, metres / 1000 AS day_km
FROM worked_days
UNION ALL
SELECT
    team_id, worker_id, work_date, leg_no, NULL, NULL, NULL,
    origin, dest, metres / 1000, sum(metres) OVER (tour ORDER BY leg_no) / 1000, sum(metres) OVER tour / 1000
FROM driven_legs
WINDOW tour AS (PARTITION BY team_id, worker_id, work_date)

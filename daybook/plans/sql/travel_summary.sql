SELECT team_id, worker_id, work_date, route, legs, missing_legs, metres / 1000 AS km
FROM worked_days
WHERE points > 0

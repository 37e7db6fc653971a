SELECT team_id, worker_id, work_date, leg_no, origin, dest, metres / 1000 AS km, is_missing
FROM driven_legs

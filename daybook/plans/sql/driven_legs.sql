SELECT * EXCLUDE (basis), strftime(work_date, '%Y-%m') AS work_month
FROM route_points
WHERE basis = 'presence' AND leg_no > 0

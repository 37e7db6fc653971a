SELECT
    team_id, origin, dest,
    count(*) AS legs,
    count(DISTINCT worker_id) AS workers,
    min(work_date) AS first_date,
    max(work_date) AS last_date
FROM driven_legs
WHERE is_missing
GROUP BY 1, 2, 3

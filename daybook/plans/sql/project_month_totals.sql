SELECT
    team_id, work_month, project,
    count(*) AS entries,
    count(DISTINCT worker_id) AS workers,
    count(DISTINCT (worker_id, work_date)) AS worker_days,
    sum(duration_s) / 3600 AS billable_hours,
    sum(duration_s) / nullif(sum(sum(duration_s)) OVER (PARTITION BY team_id, work_month), 0) AS hours_share,
    (rank() OVER (PARTITION BY team_id, work_month ORDER BY sum(duration_s) DESC))::INT AS hours_rank
FROM billable_entries
GROUP BY 1, 2, 3

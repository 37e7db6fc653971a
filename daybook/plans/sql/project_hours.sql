SELECT
    team_id, worker_id, work_date, project,
    count(*) AS entries,
    sum(b.duration_s)::BIGINT AS duration_s,
    sum(b.duration_s) / 3600 AS billable_hours
FROM billable_entries b
GROUP BY 1, 2, 3, 4

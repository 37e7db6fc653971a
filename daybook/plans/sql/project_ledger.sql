SELECT
    team_id, worker_id, work_month, project,
    (row_number() OVER (
        PARTITION BY team_id, worker_id, work_month, project ORDER BY work_date NULLS LAST, start_s
    ))::INT AS line_no,
    work_date IS NULL AS is_total,
    work_date, start_s, end_s, full_notes,
    sum(seconds) / 3600 AS line_hours
FROM (SELECT *, end_s - start_s AS seconds FROM judged_entries)
WHERE verdict = 'billable' AND project <> ''
GROUP BY team_id, worker_id, work_month, project, GROUPING SETS ((work_date, start_s, end_s, full_notes), ())

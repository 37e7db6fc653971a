WITH grid AS (
    SELECT *
    FROM (SELECT DISTINCT team_id, worker_id, work_month, work_date FROM project_cells)
    JOIN (SELECT DISTINCT team_id, worker_id, work_month, project FROM project_cells)
        USING (team_id, worker_id, work_month)
)
SELECT
    g.team_id, g.worker_id, g.work_month,
    (dense_rank() OVER (report ORDER BY g.work_date NULLS LAST))::INT AS line_no,
    g.work_date IS NULL AS is_total,
    g.work_date,
    (dense_rank() OVER (report ORDER BY g.project))::INT AS column_no,
    g.project,
    coalesce(c.hours, 0) AS billable_hours
FROM grid g
LEFT JOIN project_cells c
    ON c.team_id = g.team_id AND c.worker_id = g.worker_id AND c.work_month = g.work_month
    AND c.project = g.project AND c.work_date IS NOT DISTINCT FROM g.work_date
WINDOW report AS (PARTITION BY g.team_id, g.worker_id, g.work_month)

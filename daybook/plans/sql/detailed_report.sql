WITH shown AS (
    SELECT team_id, worker_id, work_month, project, first_date
    FROM project_cells
    WHERE work_date IS NULL
        AND project NOT IN ('', 'nan', 'None', 'תאריך', 'כניסה', 'יציאה', 'הפסקות')
        AND NOT regexp_matches(project, 'km|ק"מ', 'i')
), lists AS (
    SELECT
        e.team_id, e.worker_id, e.work_month, e.line_no,
        list(s.project ORDER BY s.first_date, s.project) AS projects,
        list(c.hours ORDER BY s.first_date, s.project) AS hours
    FROM employee_summary e
    JOIN shown s USING (team_id, worker_id, work_month)
    LEFT JOIN project_cells c
        ON c.team_id = e.team_id AND c.worker_id = e.worker_id AND c.work_month = e.work_month
        AND c.project = s.project AND c.work_date IS NOT DISTINCT FROM e.work_date
    GROUP BY 1, 2, 3, 4
)
SELECT
    team_id, worker_id, work_month, line_no, is_total, work_date, entry_s, exit_s,
    coalesce(projects, []) AS project_names,
    coalesce(hours, []) AS hours_by_project,
    break_hours, net_hours, km
FROM employee_summary
LEFT JOIN lists USING (team_id, worker_id, work_month, line_no)

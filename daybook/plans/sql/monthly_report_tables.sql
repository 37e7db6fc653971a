WITH lines AS (
    SELECT 'client_summary' AS report, team_id, worker_id, work_month, is_total, billable_hours AS figure
    FROM client_summary
    UNION ALL
    SELECT 'detailed_report', team_id, worker_id, work_month, is_total, net_hours FROM detailed_report
    UNION ALL
    SELECT 'employee_summary', team_id, worker_id, work_month, is_total, net_hours FROM employee_summary
    UNION ALL
    SELECT 'travel_summary', team_id, worker_id, strftime(work_date, '%Y-%m'), false, km FROM travel_summary
    UNION ALL
    SELECT 'project_ledger', team_id, worker_id, work_month, is_total, line_hours FROM project_ledger
), expected AS (
    SELECT
        unnest(['client_summary', 'detailed_report', 'employee_summary', 'travel_summary', 'project_ledger']) AS report,
        work_month
    FROM (SELECT DISTINCT work_month FROM presence_entries)
)
SELECT
    report, work_month,
    count(*) FILTER (NOT is_total) AS detail_rows,
    count(*) FILTER (is_total) AS total_rows,
    count(DISTINCT (team_id, worker_id)) FILTER (team_id IS NOT NULL) AS workers,
    coalesce(fsum(figure) FILTER (NOT is_total), 0) AS amount
FROM expected
LEFT JOIN lines USING (report, work_month)
GROUP BY 1, 2

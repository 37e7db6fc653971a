-- Hours per date and project, and with a null date per month and project.
SELECT
    team_id, worker_id, work_month, project, work_date,
    sum(duration_s) / 3600 AS hours,
    min(billed_on) AS first_date
FROM (SELECT *, work_date AS billed_on FROM billable_entries)
GROUP BY team_id, worker_id, work_month, project, ROLLUP (work_date)

WITH history AS (
    SELECT team_id, project, datediff('month', DATE '2025-08-01', (work_month || '-01')::DATE) AS month_no, billable_hours
    FROM project_month_totals
    WHERE work_month BETWEEN '2025-09' AND '2026-02'
), filled AS (
    SELECT team_id, project, month_no, billable_hours, coalesce(billable_hours, 0) AS hours
    FROM (SELECT DISTINCT team_id, project, unnest(range(1, 7)) AS month_no FROM history)
    LEFT JOIN history USING (team_id, project, month_no)
)
SELECT
    team_id, project,
    count(billable_hours) AS billed_months,
    avg(hours) AS mean_hours,
    regr_slope(hours, month_no) AS trend_hours,
    greatest(regr_intercept(hours, month_no) + 7 * regr_slope(hours, month_no), 0) AS forecast_hours
FROM filled
GROUP BY 1, 2

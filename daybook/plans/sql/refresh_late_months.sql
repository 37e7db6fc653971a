WITH present AS (
    SELECT *, received_at >= TIMESTAMP '2026-03-01' AS is_late
    FROM judged_entries
    WHERE verdict IN ('inactive', 'duplicate', 'billable')
), old_days AS (
    SELECT
        team_id, worker_id, work_month, work_date,
        coalesce(max(end_s) FILTER (NOT is_outside), max(end_s))
            - coalesce(min(start_s) FILTER (NOT is_outside), min(start_s))
            - sum(break_s) + greatest(sum(if(is_outside, end_s - start_s, 0)), 0) AS net_s
    FROM present
    WHERE NOT is_late
    GROUP BY 1, 2, 3, 4
), old_routes AS (
    SELECT team_id, worker_id, work_date, sum(metres) AS metres
    FROM route_points
    WHERE basis = 'on_time'
    GROUP BY 1, 2, 3
), old_months AS (
    SELECT
        team_id, worker_id, work_month,
        sum(net_s) / 3600 AS old_net_hours,
        coalesce(sum(metres), 0) / 1000 AS old_km
    FROM old_days
    LEFT JOIN old_routes USING (team_id, worker_id, work_date)
    GROUP BY 1, 2, 3
)
SELECT team_id, worker_id, work_month, new_entries, old_net_hours, old_km, net_hours, km
FROM (SELECT team_id, worker_id, work_month, count(*) AS new_entries FROM present WHERE is_late GROUP BY 1, 2, 3)
JOIN employee_summary USING (team_id, worker_id, work_month)
LEFT JOIN old_months USING (team_id, worker_id, work_month)
WHERE is_total

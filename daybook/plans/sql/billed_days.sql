SELECT a.*, coalesce(r.metres, 0) AS metres
FROM (
    SELECT
        team_id, worker_id, work_date, work_month,
        min(start_s) AS entry_s,
        max(end_s) AS exit_s,
        sum(b.break_s) AS break_s,
        max(end_s) - min(start_s) - sum(b.break_s) AS net_s
    FROM billable_entries b
    GROUP BY 1, 2, 3, 4
) a
LEFT JOIN (
    SELECT team_id, worker_id, work_date, sum(metres) AS metres
    FROM route_points
    WHERE basis = 'billed'
    GROUP BY 1, 2, 3
) r USING (team_id, worker_id, work_date)

SELECT
    team_id, worker_id, work_month,
    (row_number() OVER (PARTITION BY team_id, worker_id, work_month ORDER BY work_date NULLS LAST))::INT AS line_no,
    work_date IS NULL AS is_total,
    work_date, entry_s, exit_s,
    sum(break_s) / 3600 AS break_hours,
    sum(net_s) / 3600 AS net_hours,
    sum(metres) / 1000 AS km
FROM billed_days
GROUP BY team_id, worker_id, work_month, GROUPING SETS ((work_date, entry_s, exit_s), ())

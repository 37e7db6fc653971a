WITH attended AS (
    SELECT team_id, worker_id, work_month, sum(net_s) AS net, sum(break_s) AS breaks, count(*) FILTER (net_s < 0) AS negative_days
    FROM (SELECT *, strftime(work_date, '%Y-%m') AS work_month FROM daily_attendance)
    GROUP BY 1, 2, 3
), logged AS (
    SELECT
        team_id, worker_id, work_month,
        sum(if(verdict = 'billable', duration_s, 0)) AS billed,
        sum(if(verdict = 'inactive', duration_s, 0)) AS inactive,
        sum(if(verdict = 'duplicate', duration_s, 0)) AS repeated
    FROM judged_entries
    GROUP BY 1, 2, 3
)
SELECT
    team_id, worker_id, work_month,
    net / 3600 AS net_hours,
    breaks / 3600 AS break_hours,
    billed / 3600 AS billable_hours,
    inactive / 3600 AS inactive_hours,
    repeated / 3600 AS duplicate_hours,
    (net + breaks - billed - inactive) / 3600 AS unexplained_hours,
    negative_days
FROM attended
JOIN logged USING (team_id, worker_id, work_month)

SELECT
    team_id, worker_id, work_date, work_month,
    CASE
        WHEN points = 0 THEN 'no_travel'
        WHEN legs = 0 THEN 'no_legs'
        WHEN missing_legs > 0 THEN 'missing_distance'
        ELSE 'stored_zero'
    END AS cause,
    count(*) FILTER (metres = 0) OVER report AS zero_days,
    count(*) OVER report AS work_days
FROM worked_days
WINDOW report AS (PARTITION BY team_id, worker_id, work_month)
QUALIFY metres = 0

SELECT
    team_id, worker_id, work_month,
    count(*) FILTER (legs > 0) AS travel_days,
    count(*) FILTER (d.missing_legs > 0) AS incomplete_days,
    sum(d.missing_legs)::BIGINT AS missing_legs,
    sum(metres) / 1000 AS km,
    sum(sum(metres)) OVER (PARTITION BY team_id, worker_id, left(work_month, 4) ORDER BY work_month) / 1000 AS year_km
FROM worked_days d
GROUP BY 1, 2, 3

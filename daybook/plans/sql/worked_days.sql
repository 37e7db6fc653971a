WITH routes AS (
    SELECT
        team_id, worker_id, work_date,
        string_agg(dest, ' -> ' ORDER BY leg_no) AS route,
        count(origin) AS legs,
        count(*) FILTER (is_missing) AS missing_legs,
        sum(metres)::BIGINT AS metres
    FROM route_points
    WHERE basis = 'presence'
    GROUP BY 1, 2, 3
), counted AS (
    SELECT team_id, worker_id, work_date, work_month, count(*) FILTER (NOT is_no_travel) AS points
    FROM presence_entries
    GROUP BY 1, 2, 3, 4
)
SELECT
    a.*, work_month, points,
    if(points > 0, coalesce(r.route, ''), NULL) AS route,
    coalesce(r.legs, 0) AS legs,
    coalesce(r.missing_legs, 0) AS missing_legs,
    coalesce(r.metres, 0) AS metres
FROM daily_attendance a
JOIN counted USING (team_id, worker_id, work_date)
LEFT JOIN routes r USING (team_id, worker_id, work_date)

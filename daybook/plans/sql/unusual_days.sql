WITH figures AS (
    SELECT
        team_id, worker_id, work_date,
        unnest(['net_hours', 'km']) AS measure, unnest([net_s, metres]) AS figure, unnest([3600, 1000]) AS unit
    FROM worked_days
), usual AS (
    SELECT team_id, worker_id, measure, median(figure) AS middle FROM figures GROUP BY 1, 2, 3 HAVING count(*) >= 10
), spreads AS (
    SELECT team_id, worker_id, measure, middle, median(abs(figure - middle)) AS deviation
    FROM figures
    JOIN usual USING (team_id, worker_id, measure)
    GROUP BY 1, 2, 3, 4
)
SELECT
    team_id, worker_id, work_date, measure,
    figure / unit AS day_value, middle / unit AS usual_value, deviation / unit AS spread
FROM figures
JOIN spreads USING (team_id, worker_id, measure)
WHERE deviation > 0 AND abs(figure - middle) > 5 * deviation

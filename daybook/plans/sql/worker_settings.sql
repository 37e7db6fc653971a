WITH chosen AS (
    SELECT
        w.team_id,
        w.worker_id,
        first(s.content ORDER BY s.worker_id NULLS LAST) FILTER (s.name = 'Home_Location') AS place,
        first(s.content ORDER BY s.worker_id NULLS LAST) FILTER (s.name = 'Ignore_Keywords') AS words
    FROM (SELECT DISTINCT team_id, worker_id FROM time_entries) w
    LEFT JOIN last_settings s
        ON s.team_id = w.team_id AND coalesce(s.worker_id, w.worker_id) = w.worker_id
    GROUP BY 1, 2
)
SELECT
    team_id,
    worker_id,
    coalesce($trim(place), '') AS home,
    coalesce(
        [$clean(piece) FOR piece IN string_split(words, ',') IF $clean(piece) <> ''],
        ['סה"כ', 'Total', 'Grand Total', 'משך', 'משך יחסי']
    ) AS ignore_keywords
FROM chosen

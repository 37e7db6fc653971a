WITH spans AS (
    SELECT DISTINCT team_id, worker_id, work_date, start_s, start_s + duration_s AS until_s
    FROM presence_entries
    WHERE NOT is_outside AND duration_s > 0
)
SELECT
    team_id, worker_id, work_date,
    a.until_s AS gap_start_s,
    min(b.start_s) AS gap_end_s,
    min(b.start_s) - a.until_s AS gap_s
FROM spans a
JOIN spans b USING (team_id, worker_id, work_date)
WHERE b.until_s > a.until_s
GROUP BY 1, 2, 3, 4
HAVING min(b.start_s) > a.until_s

WITH spans AS (
    SELECT *, epoch(work_date)::BIGINT + start_s AS since, since + duration_s AS until FROM billable_entries
)
SELECT
    a.entry_id AS earlier_entry_id, b.entry_id AS later_entry_id, team_id, worker_id, b.work_date,
    (least(a.until, b.until) - b.since)::INT AS overlap_s,
    a.project = b.project AS same_project
FROM spans a
JOIN spans b USING (team_id, worker_id)
WHERE a.since < b.since AND b.since < least(a.until, b.until)

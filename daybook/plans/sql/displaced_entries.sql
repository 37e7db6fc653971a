SELECT
    d.entry_id, k.entry_id AS kept_entry_id, team_id, worker_id, work_date,
    d.project, k.project AS kept_project,
    k.duration_s - d.duration_s AS change_s,
    CASE WHEN d.project <> k.project THEN 'project' WHEN d.end_s <> k.end_s THEN 'end' ELSE 'none' END AS difference
FROM judged_entries d
JOIN billable_entries k USING (team_id, worker_id, work_date, start_s)
WHERE d.verdict = 'duplicate'

SELECT
    entry_id, team_id, worker_id, work_date, work_month, start_s, end_s, duration_s,
    project, place, break_s
FROM judged_entries
WHERE verdict = 'billable'

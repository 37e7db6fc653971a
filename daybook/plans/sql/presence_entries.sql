SELECT
    entry_id, team_id, worker_id, work_date, work_month, start_s, end_s, duration_s,
    project, place, break_s, is_outside, is_no_travel
FROM judged_entries
WHERE verdict IN ('inactive', 'duplicate', 'billable')

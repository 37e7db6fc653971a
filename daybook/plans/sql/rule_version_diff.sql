SELECT
    team_id, worker_id, work_date,
    n.entry_s, n.exit_s, n.net_s / 3600 AS net_hours, n.metres / 1000 AS km,
    o.entry_s AS old_entry_s, o.exit_s AS old_exit_s, o.net_s / 3600 AS old_net_hours, o.metres / 1000 AS old_km
FROM worked_days n
LEFT JOIN billed_days o USING (team_id, worker_id, work_date)
WHERE (n.entry_s = o.entry_s AND n.exit_s = o.exit_s AND n.net_s = o.net_s AND n.metres = o.metres) IS NOT true

SELECT team_id, worker_id, work_month, line_no, work_date, entry_s, exit_s, net_hours
FROM employee_summary
WHERE NOT is_total AND line_no <= 5

SELECT team_id, clean_name, project, verdict, count(*) AS entries, sum(duration_s) / 3600 AS lost_hours
FROM (
    SELECT e.*
    FROM judged_entries e
    SEMI JOIN project_catalog c ON c.team_id = e.team_id AND c.project = e.clean_name AND c.is_active
    WHERE work_date IS NOT NULL AND duration_s IS NOT NULL AND verdict IN ('keyword', 'summary', 'inactive')
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY team_id, worker_id, work_date, start_s)
)
GROUP BY 1, 2, 3, 4

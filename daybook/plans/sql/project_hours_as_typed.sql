WITH typed AS (
    SELECT entry_id, team_id, worker_id, $clean(project) AS project FROM time_entries
), kept AS (
    SELECT team_id, worker_id, work_date, project, duration_s AS seconds
    FROM typed
    JOIN parse_entry_times USING (entry_id)
    JOIN worker_settings USING (team_id, worker_id)
    JOIN project_catalog USING (team_id, project)
    WHERE is_active AND work_date IS NOT NULL AND duration_s IS NOT NULL
        AND $caseless(project) NOT IN ('סה"כ', 'total', 'grand total', 'start', 'end', 'duration')
        AND NOT list_contains([$caseless(word) FOR word IN ignore_keywords], $caseless(project))
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY team_id, worker_id, work_date, start_s)
)
SELECT
    team_id, worker_id, work_date, project,
    count(*) AS entries,
    sum(seconds)::BIGINT AS duration_s,
    sum(seconds) / 3600 AS billable_hours
FROM kept
GROUP BY 1, 2, 3, 4

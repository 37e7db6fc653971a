WITH entries AS (
    SELECT *
    FROM (SELECT entry_id, team_id, worker_id, received_at FROM time_entries)
    JOIN resolve_projects USING (entry_id)
    JOIN parse_entry_times USING (entry_id)
    JOIN parse_entry_details USING (entry_id)
), ignored AS (
    SELECT DISTINCT team_id, worker_id, first_hop, project, true AS is_ignored
    FROM (SELECT DISTINCT team_id, worker_id, first_hop, project, unnest([first_hop, project]) AS name FROM entries)
    JOIN (SELECT team_id, worker_id, unnest(ignore_keywords) AS word FROM worker_settings) USING (team_id, worker_id)
    WHERE name = word OR try(regexp_matches(name, word, 'i'))
), screened AS (
    SELECT
        entries.*,
        CASE
            WHEN is_ignored THEN 'keyword'
            WHEN regexp_matches(project, 'סה"כ|Total|Start|End|Duration', 'i') THEN 'summary'
            WHEN work_date IS NULL THEN 'bad_date'
            WHEN start_s IS NULL THEN 'bad_start'
            WHEN end_s IS NULL THEN 'bad_end'
            WHEN is_active IS NOT true THEN 'inactive'
        END AS unbilled
    FROM entries
    LEFT JOIN ignored USING (team_id, worker_id, first_hop, project)
    LEFT JOIN project_catalog USING (team_id, project)
)
SELECT
    * EXCLUDE (unbilled),
    coalesce(unbilled, if(entry_id < max(entry_id) OVER rivals, 'duplicate', 'billable')) AS verdict
FROM screened
WINDOW rivals AS (PARTITION BY team_id, worker_id, work_date, start_s, unbilled)

WITH hits AS (
    SELECT entry_id, team_id, worker_id, keyword, project, duration_s
    FROM (SELECT entry_id, team_id, worker_id FROM time_entries)
    JOIN resolve_projects USING (entry_id)
    JOIN parse_entry_times USING (entry_id)
    JOIN (SELECT DISTINCT team_id, worker_id, unnest(ignore_keywords) AS keyword FROM worker_settings)
        USING (team_id, worker_id)
    WHERE keyword IN (first_hop, project)
        OR try(regexp_matches(first_hop, keyword, 'i') OR regexp_matches(project, keyword, 'i'))
)
SELECT
    team_id, keyword, project,
    count(*) AS entries,
    count(*) FILTER (keywords = 1) AS sole_entries,
    count(DISTINCT worker_id) AS workers,
    coalesce(sum(duration_s), 0) / 3600 AS hit_hours
FROM (SELECT *, count(*) OVER (PARTITION BY entry_id) AS keywords FROM hits)
GROUP BY 1, 2, 3

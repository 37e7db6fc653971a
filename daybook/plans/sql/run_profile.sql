SELECT
    team_id, worker_id,
    count(*) AS raw_entries,
    count(*) FILTER (verdict NOT IN ('inactive', 'duplicate', 'billable')) AS rejected_entries,
    count(*) FILTER (verdict = 'duplicate') AS duplicates_removed,
    coalesce(list_sort(list(DISTINCT project) FILTER (verdict NOT IN ('keyword', 'summary'))), []) AS projects_seen,
    count(DISTINCT project) FILTER (verdict = 'billable') AS billable_projects,
    count(DISTINCT work_month) FILTER (verdict IN ('inactive', 'duplicate', 'billable')) AS report_months
FROM judged_entries
GROUP BY 1, 2

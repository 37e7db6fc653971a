WITH rivals AS (
    SELECT *, strftime(received_at, '%Y-%m') AS arrival_month
    FROM judged_entries
    WHERE verdict IN ('billable', 'duplicate')
), months AS (
    SELECT posting_month, lead(posting_month) OVER (ORDER BY posting_month) AS next_month
    FROM (SELECT DISTINCT arrival_month AS posting_month FROM rivals)
), billed AS (
    SELECT entry_id, team_id, project, work_month, duration_s, posting_month, next_month
    FROM rivals JOIN months ON arrival_month <= posting_month
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY posting_month, team_id, worker_id, work_date, start_s)
), postings AS (
    SELECT team_id, project, work_month, posting_month, duration_s, true AS is_charge
    FROM billed now ANTI JOIN billed was ON was.entry_id = now.entry_id AND was.next_month = now.posting_month
    UNION ALL
    SELECT team_id, project, work_month, next_month, duration_s, false
    FROM billed was ANTI JOIN billed now ON was.entry_id = now.entry_id AND was.next_month = now.posting_month
    WHERE next_month IS NOT NULL
), balances AS (
    SELECT team_id, project, work_month, posting_month, sum(duration_s) AS billed_s
    FROM billed
    GROUP BY ALL
)
SELECT
    team_id, project, work_month, posting_month,
    count(*) FILTER (is_charge) AS charged_entries,
    count(*) FILTER (NOT is_charge) AS credited_entries,
    sum(if(is_charge, duration_s, 0)) / 3600 AS charged_hours,
    sum(if(is_charge, 0, duration_s)) / 3600 AS credited_hours,
    coalesce(max(billed_s), 0) / 3600 AS billed_hours
FROM postings
LEFT JOIN balances USING (team_id, project, work_month, posting_month)
GROUP BY 1, 2, 3, 4

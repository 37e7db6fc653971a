WITH labelled AS (
    SELECT DISTINCT
        team_id, worker_id, work_month, project,
        left(regexp_replace(project, '[\[\]():*?/\\'']', '', 'g'), 30) AS safe_label
    FROM project_ledger
), tested AS (
    SELECT
        *,
        safe_label IN ('', 'סיכום לפי לקוח', 'סיכום מפורט', 'סיכום עובד מקוצר', 'סיכום נסיעות')
            OR count(*) OVER (PARTITION BY team_id, worker_id, work_month, $caseless(safe_label)) > 1 AS needs_suffix,
        '~' || row_number() OVER (PARTITION BY team_id, worker_id, work_month ORDER BY project) AS ending
    FROM labelled
)
SELECT
    * EXCLUDE (ending),
    if(needs_suffix, rpad(safe_label, (31 - len(ending))::INT, '_') || ending, safe_label) AS sheet_name
FROM tested

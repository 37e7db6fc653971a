WITH kept AS (
    SELECT *, start_s + duration_s AS until_s
    FROM presence_entries
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY team_id, worker_id, work_date, start_s)
), days AS (
    SELECT
        team_id, worker_id, work_date,
        count(*) AS entries,
        coalesce(min(start_s) FILTER (NOT is_outside), min(start_s)) AS entry_s,
        coalesce(max(until_s) FILTER (NOT is_outside), max(until_s)) AS exit_s,
        sum(break_s)::BIGINT AS break_s,
        sum(if(is_outside, duration_s, 0))::BIGINT AS outside_s,
        bool_and(is_outside) AS only_outside
    FROM kept
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (only_outside), if(only_outside, 0, exit_s - entry_s) + outside_s - break_s AS net_s
FROM days

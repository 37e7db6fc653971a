SELECT *, exit_s - entry_s - break_s + greatest(outside_s, 0) AS net_s
FROM (
    SELECT
        team_id, worker_id, work_date,
        count(*) AS entries,
        coalesce(min(start_s) FILTER (NOT is_outside), min(start_s)) AS entry_s,
        coalesce(max(end_s) FILTER (NOT is_outside), max(end_s)) AS exit_s,
        sum(break_s)::BIGINT AS break_s,
        sum(if(is_outside, end_s - start_s, 0))::BIGINT AS outside_s
    FROM presence_entries
    GROUP BY 1, 2, 3
)

SELECT
    team_id, arrival_date,
    count(*) AS entries,
    count(*) FILTER (NOT is_readable) AS unreadable,
    count(*) FILTER (is_readable AND work_month < strftime(arrival_date, '%Y-%m')) AS late_entries,
    (max(arrival_date - work_date) FILTER (is_readable))::INT AS max_lag_days
FROM (
    SELECT *, received_at::DATE AS arrival_date, work_date IS NOT NULL AND duration_s IS NOT NULL AS is_readable
    FROM time_entries
    JOIN parse_entry_times USING (entry_id)
)
GROUP BY 1, 2

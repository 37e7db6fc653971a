-- Routes on three bases: all presence, presence received before the cut-off, and billed entries.
WITH travelling AS (
    SELECT basis, team_id, worker_id, work_date, start_s, entry_id, place
    FROM (SELECT *, unnest(['presence', 'on_time', 'billed']) AS basis FROM judged_entries)
    WHERE CASE basis
        WHEN 'billed' THEN verdict = 'billable'
        ELSE verdict IN ('inactive', 'duplicate', 'billable')
            AND NOT is_no_travel
            AND (basis = 'presence' OR received_at < TIMESTAMP '2026-03-01')
    END
), tours AS (
    SELECT basis, team_id, worker_id, work_date, [home] || list(place ORDER BY start_s, entry_id) || [home] AS tour
    FROM travelling
    JOIN worker_settings USING (team_id, worker_id)
    WHERE place <> ''
    GROUP BY basis, team_id, worker_id, work_date, home
), moves AS (
    SELECT *, lag(dest) OVER (PARTITION BY basis, team_id, worker_id, work_date ORDER BY n) AS origin
    FROM (SELECT * EXCLUDE (tour), unnest(tour) AS dest, generate_subscripts(tour, 1) AS n FROM tours)
    QUALIFY origin IS DISTINCT FROM dest
)
SELECT
    basis, team_id, worker_id, work_date, origin, dest,
    (row_number() OVER (PARTITION BY basis, team_id, worker_id, work_date ORDER BY n) - 1)::INT AS leg_no,
    coalesce(d.metres, 0) AS metres,
    origin IS NOT NULL AND d.metres IS NULL AS is_missing
FROM moves
LEFT JOIN stored_distances d USING (team_id, origin, dest)

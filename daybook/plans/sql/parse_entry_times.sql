WITH dates AS (
    SELECT
        entry_id,
        split_part($trim(date_text), ' ', 1) AS cell,
        regexp_split_to_array(cell, '[/.-]') AS part,
        CASE
            WHEN regexp_full_match(cell, '\d\d?[/.-]\d\d?[/.-]\d{4}')
                THEN try(make_date(part[3]::INT, part[2]::INT, part[1]::INT))
            WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') THEN try_cast(cell AS DATE)
        END AS parsed
    FROM time_entries
), cells AS (
    SELECT entry_id, 'start' AS edge, $trim(start_text) AS cell FROM time_entries
    UNION ALL
    SELECT entry_id, 'end', $trim(end_text) FROM time_entries
), clocks AS (
    SELECT
        entry_id,
        edge,
        regexp_extract(cell, '(?s)^(?:\d{4}-\d\d-\d\d )?(\d\d?):(\d\d?)(?::(.*))?$', ['h', 'm', 's']) AS clock,
        CASE
            WHEN regexp_full_match(cell, '\d+(\.\d+)?') AND try_cast(cell AS DOUBLE) < 1e6
                THEN trunc(cell::DOUBLE * 24 * 3600)::BIGINT % 86400
            WHEN try_cast(clock['h'] AS INT) <= 23 AND try_cast(clock['m'] AS INT) <= 59
                THEN clock['h']::INT * 3600 + clock['m']::INT * 60
                    + if(regexp_full_match(clock['s'], '[0-5]?\d'), clock['s']::INT, 0)
        END::INT AS seconds
    FROM cells
)
SELECT
    d.entry_id,
    if(year(parsed) BETWEEN 1678 AND 2261, parsed, NULL) AS work_date,
    strftime(work_date, '%Y-%m') AS work_month,
    s.seconds AS start_s,
    e.seconds AS end_s,
    (end_s - start_s + 86400) % 86400 AS duration_s
FROM dates d
JOIN clocks s ON s.entry_id = d.entry_id AND s.edge = 'start'
JOIN clocks e ON e.entry_id = d.entry_id AND e.edge = 'end'

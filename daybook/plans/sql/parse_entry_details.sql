WITH split AS (
    SELECT
        *,
        [$trim(field) FOR field IN string_split(replace(breaks, 'null', ''), ':')] AS fields,
        coalesce(description, '') || ' ' || coalesce(notes, '') AS merged
    FROM time_entries
)
SELECT
    entry_id,
    CASE
        WHEN len(fields) IN (2, 3)
            AND list_bool_and([regexp_full_match(field, '[+-]?\d{1,6}') FOR field IN fields])
            THEN fields[1]::BIGINT * 3600 + fields[2]::BIGINT * 60 + coalesce(fields[3]::BIGINT, 0)
        ELSE 0
    END AS break_s,
    contains(coalesce(tags, ''), 'מחוץ לשעות העבודה') AS is_outside,
    contains(coalesce(tags, ''), 'ללא נסיעה') AS is_no_travel,
    $trim(merged) AS full_notes
FROM split

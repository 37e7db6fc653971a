WITH cells AS (
    SELECT false AS is_import, team_id, row_id, origin, dest, replace(km_text, 'ק"מ', '') AS cell
    FROM distance_rows
    UNION ALL
    SELECT true, team_id, row_id, origin, dest, replace(km_text, 'ק"מ', '') FROM distance_imports
), usable AS (
    SELECT
        is_import, team_id, row_id,
        $clean(origin) AS a,
        $clean(dest) AS b,
        if(
            regexp_full_match($trim(cell), '[+-]?\d{1,9}(\.\d+)?'),
            ($trim(cell)::DECIMAL(24, 3) * 1000)::BIGINT,
            0
        ) AS length
    FROM cells
    WHERE $trim(cell) <> '' AND a <> '' AND b <> '' AND a <> b
)
SELECT
    is_import, team_id, origin, dest,
    arg_max(length, row_id) AS metres,
    max(row_id) AS row_id,
    count(*) AS stored_rows,
    min(length) AS min_metres,
    max(length) AS max_metres
FROM (SELECT *, unnest([a, b]) AS origin, unnest([b, a]) AS dest FROM usable)
GROUP BY 1, 2, 3, 4

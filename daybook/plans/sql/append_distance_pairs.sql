SELECT
    team_id,
    unnest([a, b]) AS origin,
    unnest([b, a]) AS dest,
    if(isfinite(given), given, 0) AS km,
    isfinite(given) IS NOT true AS is_placeholder
FROM (SELECT team_id, $clean(origin) AS a, $clean(dest) AS b, km AS given FROM pair_requests)
WHERE a <> '' AND b <> '' AND a <> b

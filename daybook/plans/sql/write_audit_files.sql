SELECT
    team_id,
    row_number() OVER (PARTITION BY team_id ORDER BY origin, dest) AS line_no,
    regexp_replace(origin || ' <--> ' || dest, '[\r\n]', ' ', 'g') AS line_text
FROM missing_pairs

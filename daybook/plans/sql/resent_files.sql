SELECT
    team_id, worker_id, sha256(file_bytes) AS sha256,
    count(*) AS copies,
    min(file_id) AS first_file_id,
    max(file_id) AS last_file_id
FROM inbox_files
WHERE NOT regexp_matches(file_name, 'Config|Distance|מיקומים') AND octet_length(file_bytes) > 0
GROUP BY team_id, worker_id, file_bytes
HAVING copies > 1

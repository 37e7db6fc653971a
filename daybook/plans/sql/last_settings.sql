SELECT team_id, worker_id, $clean(setting_key) AS name, arg_max($clean(setting_value), row_id) AS content
FROM setting_rows
GROUP BY 1, 2, 3

-- DuckDB counts edits in bytes, so each pair is first respelled in single-byte characters.
WITH unlisted AS (
    SELECT team_id, project, entries FROM inactive_projects WHERE NOT is_listed AND project <> ''
), pairs AS (
    SELECT
        team_id, u.project, c.project AS suggestion, c.is_active,
        array_to_string(list_distinct(string_split($lower(u.project) || $lower(c.project), '')), '') AS letters,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS codes
    FROM unlisted u
    JOIN project_catalog c USING (team_id)
    WHERE c.project <> ''
), closest AS (
    SELECT
        team_id, project, suggestion,
        levenshtein(translate($lower(project), letters, codes), translate($lower(suggestion), letters, codes))::INT AS edits
    FROM pairs
    WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY team_id, project ORDER BY edits, is_active DESC, suggestion) = 1
)
SELECT * FROM unlisted LEFT JOIN closest USING (team_id, project)

WITH typed AS (
    SELECT entry_id, team_id, nullif(home, '') AS home, $clean(project) AS clean_name
    FROM time_entries
    JOIN worker_settings USING (team_id, worker_id)
), once AS (
    SELECT e.*, coalesce(target, if(clean_name IN ('בית', 'הבית'), home, NULL), clean_name) AS first_hop
    FROM typed e
    LEFT JOIN name_mapping m ON m.team_id = e.team_id AND m.name = clean_name
), twice AS (
    SELECT e.*, coalesce(target, if($trim(first_hop) IN ('בית', 'הבית'), home, NULL), $trim(first_hop)) AS hop
    FROM once e
    LEFT JOIN name_mapping m ON m.team_id = e.team_id AND m.name = $trim(first_hop)
), thrice AS (
    SELECT e.*, coalesce(target, if($trim(hop) IN ('בית', 'הבית'), home, NULL), $trim(hop)) AS project
    FROM twice e
    LEFT JOIN name_mapping m ON m.team_id = e.team_id AND m.name = $trim(hop)
)
SELECT entry_id, clean_name, first_hop, project, coalesce($trim(target), $trim(project)) AS place
FROM thrice e
LEFT JOIN name_mapping m ON m.team_id = e.team_id AND m.name = $trim(project)

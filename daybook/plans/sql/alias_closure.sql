WITH RECURSIVE walk AS (
    SELECT team_id, name AS project, [name] AS trail FROM name_mapping
    UNION ALL
    SELECT w.team_id, w.project, list_append(w.trail, m.target)
    FROM walk w
    JOIN name_mapping m ON m.team_id = w.team_id AND m.name = w.trail[-1] AND m.target <> m.name
    WHERE list_unique(w.trail) = len(w.trail) OR len(w.trail) < 4
), longest AS (
    SELECT team_id, project, arg_max(trail, len(trail)) AS path FROM walk GROUP BY 1, 2
)
SELECT
    team_id,
    project,
    if(list_unique(path) = len(path), path[-1], NULL) AS final_name,
    if(final_name IS NULL, NULL, len(path) - 1)::INT AS hops,
    coalesce(path[4], path[-1]) AS billed_name,
    CASE WHEN hops IS NULL THEN 'cycle' WHEN hops > 3 THEN 'cut_short' ELSE 'ok' END AS chain_status
FROM longest

WITH RECURSIVE reach AS (
    SELECT team_id, origin AS place, origin AS reached FROM stored_distances
    UNION
    SELECT r.team_id, r.place, d.dest
    FROM reach r
    JOIN stored_distances d ON d.team_id = r.team_id AND d.origin = r.reached AND d.metres > 0
)
SELECT *, island = first(island) OVER (PARTITION BY team_id ORDER BY island_size DESC, island) AS is_main
FROM (SELECT team_id, place, min(reached) AS island, count(*) AS island_size FROM reach GROUP BY 1, 2)

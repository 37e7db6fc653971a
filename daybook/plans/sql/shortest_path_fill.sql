WITH RECURSIVE best(team_id, origin, dest, metres, hops) USING KEY (team_id, origin, dest) AS (
    SELECT DISTINCT team_id, origin, origin, 0::BIGINT, 0 FROM missing_pairs
    UNION ALL
    SELECT p.team_id, p.origin, d.dest, min(p.metres + d.metres), min(p.hops) + 1
    FROM best p
    JOIN stored_distances d ON d.team_id = p.team_id AND d.origin = p.dest AND d.metres > 0
    LEFT JOIN recurring.best k ON k.team_id = p.team_id AND k.origin = p.origin AND k.dest = d.dest
    WHERE k.metres IS NULL OR p.metres + d.metres < k.metres
    GROUP BY 1, 2, 3
)
SELECT team_id, origin, dest, legs, metres / 1000 AS path_km, hops
FROM missing_pairs
LEFT JOIN best USING (team_id, origin, dest)

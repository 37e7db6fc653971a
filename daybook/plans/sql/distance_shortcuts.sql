SELECT
    d.team_id, d.origin AS place_a, d.dest AS place_b,
    d.metres / 1000 AS km,
    a.dest AS via,
    (a.metres + b.metres) / 1000 AS via_km,
    (d.metres - a.metres - b.metres) / 1000 AS excess_km
FROM stored_distances d
JOIN stored_distances a ON a.team_id = d.team_id AND a.origin = d.origin AND a.metres > 0
JOIN stored_distances b ON b.team_id = d.team_id AND b.origin = a.dest AND b.dest = d.dest AND b.metres > 0
WHERE d.origin < d.dest AND a.metres + b.metres < d.metres
QUALIFY row_number() OVER (PARTITION BY d.team_id, d.origin, d.dest ORDER BY a.metres + b.metres, a.dest) = 1

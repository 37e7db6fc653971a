SELECT
    team_id, least(origin, dest) AS place_a, greatest(origin, dest) AS place_b,
    count(*) AS legs,
    (sum(count(*)) OVER ())::BIGINT AS total_legs
FROM driven_legs
GROUP BY 1, 2, 3
QUALIFY legs * 5000 >= total_legs

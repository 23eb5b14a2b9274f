-- The players of the holder and of its opponent who stand in the zone of the live ball, all turned as the ball is.
WITH turned AS (
    SELECT match_id, frame_id, h.team_id, h.possession_zone, b.zone_id, p.team_id = h.team_id AS attacks,
        round((pitch_x / 2 + if(b.attacking_direction = 1, p.x, -p.x))::DECIMAL(18, 9), 2)::DOUBLE AS along,
        round((pitch_y / 2 + if(b.attacking_direction = 1, p.y, -p.y))::DECIMAL(18, 9), 2)::DOUBLE AS across
    FROM silver_positions h
    JOIN match_info USING (match_id)
    JOIN bronze_positions b USING (match_id, frame_id)
    JOIN bronze_positions p USING (match_id, frame_id)
    WHERE h.has_possession AND h.play_state = 'active' AND b.team_id = 'BALL' AND b.x_norm + b.y_norm IS NOT NULL
        AND p.team_id NOT IN ('BALL', 'referee')
),
placed AS (
    SELECT *, zone_id = 3 * ((along >= 35)::INT + (along >= 70)::INT) + (across >= 68 / 3)::INT
        + (across >= 136 / 3)::INT + 1 AS inside
    FROM turned
),
frames AS (
    SELECT match_id, frame_id, team_id, possession_zone,
        count(*) FILTER (inside AND attacks) AS own, count(*) FILTER (inside AND NOT attacks) AS other
    FROM placed GROUP BY ALL HAVING NOT bool_and(attacks)
)
SELECT team_id, possession_zone, count(*) AS n_frames, avg(own) AS avg_attackers, avg(other) AS avg_defenders,
    100 * avg((own > other)::INT) AS overload_pct
FROM frames GROUP BY ALL

-- Each player's steps from one zone into another.
SELECT match_id, person_id, team_id, prev_pitch_zone AS from_zone, pitch_zone AS to_zone, count(*) AS n_moves,
    avg(speed) FILTER (speed <= 12) AS avg_speed
FROM bronze_positions
WHERE team_id NOT IN ('BALL', 'referee') AND x_norm + y_norm + prev_x_norm + prev_y_norm IS NOT NULL
    AND coalesce(attacking_direction, -1) = coalesce(prev_attacking_direction, -1) AND pitch_zone <> prev_pitch_zone
GROUP BY ALL

-- Bronze rows per zone.
SELECT zone_id, pitch_zone, count(*) AS n_rows,
    count(*) FILTER (team_id NOT IN ('BALL', 'referee')) AS n_player,
    count(*) FILTER (team_id = 'BALL') AS n_ball,
    count(*) FILTER (team_id = 'referee') AS n_referee,
    count(*) FILTER (x_norm IS NULL OR y_norm IS NULL) AS n_unplaced
FROM bronze_positions GROUP BY ALL

-- Frames without exactly three silver rows.
SELECT match_id, frame_id, count(*) AS n_rows, bool_or(team_id = 'BALL') AS has_ball
FROM silver_positions GROUP BY ALL HAVING count(*) <> 3

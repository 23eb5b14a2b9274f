-- Each entity's bronze rows in frame order.
SELECT match_id, person_id, row_number() OVER (PARTITION BY match_id, person_id ORDER BY frame_id)::INT AS step,
    frame_id, x, prev_x, y, prev_y, speed, prev_speed, ball_distance, prev_ball_distance
FROM bronze_positions

-- The ball rows whose side or status differs from the one before.
SELECT match_id, frame_id, "timestamp", ball_possession, ball_status, x, y, speed
FROM ball_track
WINDOW w AS (PARTITION BY match_id ORDER BY frame_id)
QUALIFY ball_possession <> lag(ball_possession) OVER w OR ball_status <> lag(ball_status) OVER w

-- The ball's rows by status, side and movement.
WITH states AS (
    SELECT ball_status, ball_possession, distance = 0 AS distance_is_zero, count(*) AS n_rows
    FROM raw_positions WHERE team_id = 'BALL' GROUP BY ALL
)
SELECT *, coalesce(ball_status = 0 AND NOT distance_is_zero, false) AS dead_ball_moves,
    coalesce(ball_possession NOT IN (1, 2), true) AS bad_possession_code
FROM states

-- Each stage with the ball's speed, and its score with the previous point turned like the current one.
WITH turned AS (
    SELECT match_id, frame_id, speed, distance, if(attacking_direction = 1, 1, -1) AS turn,
        round((pitch_x / 2 + turn * prev_x)::DECIMAL(18, 9), 2)::DOUBLE AS before_x,
        round((pitch_y / 2 + turn * prev_y)::DECIMAL(18, 9), 2)::DOUBLE AS before_y,
        round(sqrt((before_x - 105) ^ 2 + (before_y - 34) ^ 2), 2) AS to_goal,
        round((1 / (1 + to_goal))::DECIMAL(18, 14), 4)::DOUBLE AS weight_before
    FROM bronze_positions JOIN match_info USING (match_id) WHERE team_id = 'BALL'
)
SELECT match_id, game_section, stage_id, team_id, round(sum(frame_score), 4) AS cumulative_score,
    avg(speed) FILTER (distance > 0) AS true_ball_speed,
    round(sum(weight_ball_distance_target - weight_before), 4) AS steady_score
FROM staged_frames JOIN turned USING (match_id, frame_id) GROUP BY ALL

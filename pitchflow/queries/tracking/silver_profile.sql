-- The size of silver, and the fill and range of its main measures.
SELECT count(*) AS n_rows, count(DISTINCT match_id) AS distinct_match_id, count(DISTINCT team_id) AS distinct_team_id,
    count(offside_line) AS n_offside_line, min(offside_line) AS min_offside_line, max(offside_line) AS max_offside_line,
    count(ball_distance_target) AS n_ball_distance_target, min(ball_distance_target) AS min_ball_distance_target,
    max(ball_distance_target) AS max_ball_distance_target,
    count(frame_score) AS n_frame_score, min(frame_score) AS min_frame_score, max(frame_score) AS max_frame_score
FROM silver_positions

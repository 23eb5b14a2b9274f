-- One row per stage, with the metrics of the holder (h) and of the other club (o).
SELECT possession_id, stage_id, match_id, h.game_section,
    printf('%02d:%02d', max(elapsed) // 1500, max(elapsed) // 25 % 60) AS cumulative_time,
    h.team_id, max(o.team_id) AS opponent_id, min(frame_id) AS start_frame, max(frame_id) AS end_frame,
    count(*) AS num_frames, count(*) / 25 AS duration_sec, round(count(*) / 1500, 2) AS duration_min,
    count(*) FILTER (h.play_state = 'active') AS active_frames,
    count(*) FILTER (h.play_state = 'interruption') AS interruption_frames,
    h.possession_zone, round(sum(h.frame_score), 4) AS cumulative_score,
    min(h.ball_distance_target) AS min_ball_distance_target,
    round((avg(h.players[1].speed) FILTER (h.players[1].distance > 0))::DECIMAL(18, 9), 2)::DOUBLE AS avg_ball_speed,
    round(avg(h.offside_line)::DECIMAL(18, 9), 2)::DOUBLE AS avg_offside_line,
    round(avg(h.offside_line_perc)::DECIMAL(18, 9), 2)::DOUBLE AS avg_offside_line_perc,
    max(o.possession_zone) AS opponent_possession_zone,
    round(coalesce(sum(o.frame_score), 0), 4) AS opponent_cumulative_score,
    min(o.ball_distance_target) AS opponent_min_ball_distance_target,
    round(avg(o.offside_line)::DECIMAL(18, 9), 2)::DOUBLE AS opponent_avg_offside_line,
    round(avg(o.offside_line_perc)::DECIMAL(18, 9), 2)::DOUBLE AS opponent_avg_offside_line_perc
FROM staged_frames h
LEFT JOIN (SELECT * FROM silver_positions WHERE NOT has_possession AND team_id <> 'BALL') o USING (match_id, frame_id)
GROUP BY ALL

-- Each possession's zones in order, and the frames before it first reaches the final third.
WITH steps AS (
    SELECT *, min(stage_id) FILTER (zone_id >= 7) OVER (PARTITION BY match_id, game_section, possession_id) AS arrival
    FROM gold_possession_zones JOIN zones ON zone_label = possession_zone
)
SELECT match_id, game_section, possession_id, team_id, string_agg(zone_id, '>' ORDER BY stage_id) AS route,
    count(*) AS n_stages, min(start_frame) AS start_frame, max(end_frame) AS end_frame,
    sum(num_frames)::BIGINT AS num_frames, round(sum(cumulative_score), 4) AS total_score,
    min(min_ball_distance_target) AS min_goal_distance,
    sum(num_frames * (stage_id < arrival)::INT)::BIGINT AS frames_to_final_third
FROM steps GROUP BY ALL

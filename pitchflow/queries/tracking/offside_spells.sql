-- Runs of frames in which a player (p) of the holder is beyond halfway, the ball (b) and the opponent's (o) line.
WITH offside AS (
    SELECT match_id, p.game_section, team_id, p.person_id, frame_id,
        round((p.x_norm - greatest(pitch_x / 2, b.x_norm, pitch_x - o.offside_line))::DECIMAL(18, 9), 2)::DOUBLE
            AS margin
    FROM bronze_positions p
    SEMI JOIN (SELECT * FROM silver_positions WHERE has_possession AND play_state = 'active')
        USING (match_id, frame_id, team_id)
    SEMI JOIN (SELECT match_id, game_section FROM attack_directions GROUP BY ALL HAVING sum(attacking_direction) = 0)
        USING (match_id, game_section)
    JOIN (SELECT match_id, frame_id, x_norm FROM bronze_positions WHERE team_id = 'BALL') b USING (match_id, frame_id)
    JOIN (SELECT match_id, frame_id, offside_line FROM silver_positions WHERE NOT has_possession) o
        USING (match_id, frame_id)
    JOIN match_info USING (match_id)
    WHERE b.x_norm IS NOT NULL AND o.offside_line IS NOT NULL AND margin > 0
),
tagged AS (
    SELECT *, frame_id - row_number() OVER (PARTITION BY match_id, game_section, person_id ORDER BY frame_id) AS run
    FROM offside
)
SELECT match_id, person_id, min(frame_id) AS start_frame, max(frame_id) AS end_frame, game_section, team_id,
    count(*) AS num_frames, max(margin) AS max_margin
FROM tagged GROUP BY match_id, person_id, game_section, team_id, run

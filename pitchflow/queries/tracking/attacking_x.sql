-- Every position, signed by the direction of its own team or of the ball's holder.
WITH sided AS (
    SELECT match_id, game_section, frame_id, team_id, person_id, x,
        CASE WHEN team_id <> 'BALL' THEN team_id
             WHEN ball_possession = 1 THEN home_team_id
             WHEN ball_possession = 2 THEN guest_team_id END AS effective_team_id
    FROM raw_positions LEFT JOIN match_info USING (match_id)
)
SELECT s.*, attacking_direction, x * attacking_direction AS x_attacking
FROM sided s
LEFT JOIN attack_directions d
    ON d.match_id = s.match_id AND d.game_section = s.game_section AND d.team_id = s.effective_team_id

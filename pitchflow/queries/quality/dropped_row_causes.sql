-- Positions without a previous frame.
SELECT match_id, person_id, frame_id, game_section, team_id,
    CASE WHEN frame_id IN (10000, 100000) THEN 'half_start'
         WHEN last_seen_frame IS NULL THEN 'late_entrant' ELSE 're_entry' END AS cause,
    last_seen_frame
FROM track_steps WHERE NOT continued

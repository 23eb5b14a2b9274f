-- The offside line of the club without the ball, in live play.
SELECT team_id, possession_zone, count(*) AS n_frames, count(DISTINCT match_id) AS n_matches,
    avg(offside_line) AS avg_offside_line, median(offside_line) AS median_offside_line
FROM silver_positions
SEMI JOIN (SELECT match_id, frame_id FROM silver_positions WHERE has_possession) USING (match_id, frame_id)
WHERE team_id <> 'BALL' AND NOT has_possession AND play_state = 'active' AND offside_line IS NOT NULL
GROUP BY ALL

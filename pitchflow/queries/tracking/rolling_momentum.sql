-- Each club's live possession and score over the last 125 frames.
SELECT match_id, game_section, frame_id, team_id, count(*) OVER w AS span_frames,
    count(*) FILTER (has_possession AND play_state = 'active') OVER w AS held_frames,
    round(coalesce(sum(frame_score) FILTER (has_possession AND play_state = 'active') OVER w, 0), 4) AS momentum
FROM silver_positions WHERE team_id <> 'BALL'
WINDOW w AS (PARTITION BY match_id, game_section, team_id ORDER BY frame_id RANGE 124 PRECEDING)

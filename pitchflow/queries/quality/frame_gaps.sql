-- Kept frames that do not follow the kept frame before them.
SELECT *, lag(frame_id) OVER w AS prev_frame, frame_id - lag(frame_id) OVER w - 1 AS missing_frames
FROM (SELECT DISTINCT match_id, game_section, frame_id FROM track_steps WHERE continued)
WINDOW w AS (PARTITION BY match_id, game_section ORDER BY frame_id)
QUALIFY missing_frames > 0

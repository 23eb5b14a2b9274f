-- Each distinct position with the frame and section of the person's row before it.
SELECT *, lag(frame_id) OVER w AS last_seen_frame, lag(game_section) OVER w AS last_section,
    coalesce(lag(frame_id) OVER w = frame_id - 1, false) AS continued
FROM (SELECT DISTINCT match_id, person_id, frame_id, game_section, team_id FROM raw_positions)
WINDOW w AS (PARTITION BY match_id, person_id ORDER BY frame_id)

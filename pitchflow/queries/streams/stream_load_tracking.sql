-- The latest version of each delivered position.
SELECT * EXCLUDE (entry_no) FROM delivered_positions
WHERE COLUMNS('^(frame_id|match_id|game_section|team_id|person_id|timestamp)$') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id, frame_id, person_id ORDER BY line_id DESC, entry_no DESC) = 1

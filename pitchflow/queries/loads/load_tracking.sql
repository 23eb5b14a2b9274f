-- Every delivered position.
SELECT * EXCLUDE (line_id, entry_no) FROM delivered_positions

-- The frame range and size of each half.
SELECT match_id, game_section, min(frame_id) AS min_frame, max(frame_id) AS max_frame,
    count(*) AS n_rows, count(DISTINCT frame_id) AS n_frames
FROM raw_positions GROUP BY ALL

-- The edges of each match's halves, and the rows that follow on from another section.
SELECT match_id, bool_or(game_section = 'firstHalf' AND frame_id = 10000) AS has_first_start,
    bool_or(game_section = 'secondHalf' AND frame_id = 100000) AS has_second_start,
    max(frame_id) FILTER (game_section = 'firstHalf') AS first_half_last_frame,
    min(frame_id) FILTER (game_section = 'secondHalf') AS second_half_first_frame,
    count(*) FILTER (continued AND last_section <> game_section) AS n_leaks
FROM track_steps GROUP BY ALL

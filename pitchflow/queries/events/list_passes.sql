-- Passes with a direction, in time order.
SELECT row_number() OVER (PARTITION BY match_id ORDER BY event_time, event_id, play_context)::INT AS list_no,
    match_id, event_id, event_time, play_context, player, recipient, team, evaluation, x_source_position,
    y_source_position, x_position, y_position, play_origin, height, distance, pass_direction, pass_one_two,
    pass_free_kick_layup
FROM extract_plays WHERE pass_direction IS NOT NULL

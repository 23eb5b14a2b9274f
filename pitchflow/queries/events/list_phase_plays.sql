-- Plays with a possession phase, in the order of that phase.
SELECT row_number() OVER (PARTITION BY match_id ORDER BY ball_possession_phase, event_id, play_context)::INT AS list_no,
    match_id, event_id, event_time, play_context, player, team, ball_possession_phase, evaluation, play_origin,
    height, distance
FROM extract_plays WHERE ball_possession_phase IS NOT NULL

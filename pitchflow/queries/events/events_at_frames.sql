-- Each event with the latest ball row of the second before it.
SELECT event_id, e.match_id, event_time, frame_id, x AS ball_x, y AS ball_y, ball_possession, ball_status,
    frame_id - calculated_frame AS frame_drift
FROM match_events e
LEFT JOIN ball_track b ON b.match_id = e.match_id
    AND epoch_us(b."timestamp") BETWEEN epoch_us(event_time) - 1000000 AND epoch_us(event_time)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY b."timestamp" DESC, frame_id DESC) = 1

-- The ball's frames in the second after each event.
SELECT event_id, e.match_id, event_time, count(*) AS n_frames, count(*) FILTER (ball_status = 1) AS live_frames,
    min(frame_id) AS first_frame, max(speed) AS top_ball_speed
FROM (SELECT DISTINCT event_id, match_id, event_time FROM match_events) e
JOIN ball_track b ON b.match_id = e.match_id
    AND epoch_us(b."timestamp") BETWEEN epoch_us(event_time) AND epoch_us(event_time) + 999999
GROUP BY ALL

-- The ball's frames in each 30-second window; windows start every 10 seconds.
WITH placed AS (
    SELECT *, to_timestamp((epoch_us("timestamp") // 10000000 - unnest([0, 1, 2])) * 10) AS window_start
    FROM ball_track
)
SELECT match_id, window_start, to_timestamp(epoch(window_start) + 30) AS window_end, count(*) AS n_frames,
    count(*) FILTER (ball_status = 1 AND ball_possession = 1) AS home_frames,
    count(*) FILTER (ball_status = 1 AND ball_possession = 2) AS guest_frames,
    100 * home_frames / nullif(home_frames + guest_frames, 0) AS home_pct
FROM placed GROUP BY match_id, window_start

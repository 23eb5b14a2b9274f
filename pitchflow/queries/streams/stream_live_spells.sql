-- Live ball frames, cut wherever 300 milliseconds or more pass between two.
WITH marked AS (
    SELECT *, epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) >= 300000 AS paused
    FROM ball_track WHERE ball_status = 1 WINDOW w AS (PARTITION BY match_id ORDER BY "timestamp")
),
numbered AS (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY match_id ORDER BY "timestamp") AS spell FROM marked)
SELECT match_id, min("timestamp") AS start_time, max("timestamp") AS end_time, count(*) AS n_frames,
    count(*) FILTER (ball_possession = 1) AS home_frames, count(*) FILTER (ball_possession = 2) AS guest_frames
FROM numbered GROUP BY match_id, spell

-- Runs of live and of interrupted play.
WITH tagged AS (
    SELECT *, (row_number() OVER (PARTITION BY match_id, game_section ORDER BY frame_id)
        - row_number() OVER (PARTITION BY match_id, game_section, play_state ORDER BY frame_id))::INT AS group_id
    FROM (SELECT DISTINCT match_id, game_section, frame_id, play_state FROM silver_positions)
),
runs AS (
    SELECT match_id, game_section, play_state, group_id,
        min(frame_id) AS start_frame, max(frame_id) AS end_frame, count(*) AS num_frames
    FROM tagged GROUP BY ALL
)
SELECT row_number() OVER (PARTITION BY match_id ORDER BY start_frame)::INT AS row_num, *,
    num_frames / 25 AS duration_sec, round(num_frames / 1500, 2) AS duration_min,
    printf('%02d:%02d', sum(num_frames) OVER w // 1500, sum(num_frames) OVER w // 25 % 60) AS cumulative_time
FROM runs WINDOW w AS (PARTITION BY match_id, game_section ORDER BY start_frame)

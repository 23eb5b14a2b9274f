-- Runs of the team in possession, over live frames only.
WITH tagged AS (
    SELECT *, (row_number() OVER (PARTITION BY match_id, game_section ORDER BY frame_id)
        - row_number() OVER (PARTITION BY match_id, game_section, team_id ORDER BY frame_id))::INT AS group_id
    FROM silver_positions WHERE has_possession AND play_state = 'active'
),
runs AS (
    SELECT match_id, game_section, team_id, group_id,
        min(frame_id) AS start_frame, max(frame_id) AS end_frame, count(*) AS num_frames,
        count(*) / 25 AS duration_sec, round(count(*) / 1500, 2) AS duration_min,
        min("timestamp") AS start_time, max("timestamp") AS end_time
    FROM tagged GROUP BY ALL
)
SELECT row_number() OVER (PARTITION BY match_id ORDER BY start_frame)::INT AS row_num, * FROM runs

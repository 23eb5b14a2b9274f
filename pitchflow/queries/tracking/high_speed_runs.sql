-- Stretches of at least 25 consecutive frames at 5.5 to 12 m/s.
WITH fast AS (
    SELECT *, frame_id - row_number() OVER (PARTITION BY match_id, game_section, person_id ORDER BY frame_id) AS run
    FROM (SELECT DISTINCT * FROM raw_positions)
    WHERE team_id NOT IN ('BALL', 'referee') AND speed BETWEEN 5.5 AND 12
)
SELECT match_id, person_id, min(frame_id) AS start_frame, max(frame_id) AS end_frame, game_section, team_id,
    count(*) AS num_frames, max(speed) AS top_speed, sum(distance) AS run_distance
FROM fast GROUP BY match_id, person_id, game_section, team_id, run HAVING count(*) >= 25

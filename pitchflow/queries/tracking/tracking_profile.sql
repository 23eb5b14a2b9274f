-- The size and range of the positions.
SELECT count(*) AS n_rows, count(*) FILTER (team_id = 'BALL') AS n_ball_rows,
    count(DISTINCT match_id) AS n_matches, count(DISTINCT team_id) AS n_teams,
    count(DISTINCT person_id) AS n_persons, count(DISTINCT (match_id, frame_id)) AS n_frames,
    min(frame_id) AS min_frame, max(frame_id) AS max_frame,
    min("timestamp") AS min_time, max("timestamp") AS max_time,
    count(ball_possession) AS n_with_possession, count(ball_status) AS n_with_status, count(z) AS n_with_z
FROM raw_positions

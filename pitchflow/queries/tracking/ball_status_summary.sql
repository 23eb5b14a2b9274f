-- The ball's rows, speed and displacement in each status.
SELECT ball_status, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS pct, count(speed) AS n_speed,
    min(speed) AS min_speed, max(speed) AS max_speed, avg(speed) AS avg_speed,
    min(distance) AS min_distance, max(distance) AS max_distance, avg(distance) AS avg_distance
FROM raw_positions WHERE team_id = 'BALL' GROUP BY ball_status

-- Each tracked player's time, distance and plausible speeds.
SELECT match_id, person_id, t.team_id, s.team_id IS NOT NULL AS on_sheet, short_name, playing_position,
    count(*) / 25 AS tracked_sec, sum(distance) AS total_distance,
    avg(speed) FILTER (speed <= 12) AS avg_speed, max(speed) FILTER (speed <= 12) AS top_speed
FROM (SELECT DISTINCT * FROM raw_positions WHERE team_id NOT IN ('BALL', 'referee')) t
LEFT JOIN (SELECT DISTINCT * FROM match_players) s USING (match_id, person_id)
GROUP BY ALL

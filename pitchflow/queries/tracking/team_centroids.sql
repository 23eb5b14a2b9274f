-- Each team's mean position over the first 501 frames of a half.
SELECT match_id, game_section, team_id, avg(x) AS avg_x, avg(y) AS avg_y, count(*) AS n_rows
FROM raw_positions JOIN match_teams USING (match_id, team_id)
WHERE frame_id BETWEEN 10000 AND 10500 OR frame_id BETWEEN 100000 AND 100500
GROUP BY ALL

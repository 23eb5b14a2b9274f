-- Each player's mean position over the 201 opening frames of a half.
SELECT match_id, game_section, team_id, person_id, avg(x) AS avg_x, avg(y) AS avg_y, count(*) AS n_rows
FROM raw_positions JOIN match_teams USING (match_id, team_id)
WHERE game_section = 'firstHalf' AND frame_id BETWEEN 10000 AND 10200
   OR game_section = 'secondHalf' AND frame_id BETWEEN 100000 AND 100200
GROUP BY ALL

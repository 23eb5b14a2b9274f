-- A team attacks away from its goalkeeper.
SELECT match_id, game_section, team_id, if(avg_x < 0, 1, -1) AS attacking_direction, avg_x AS gk_avg_x
FROM infer_goalkeeper

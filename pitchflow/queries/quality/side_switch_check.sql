-- Each team's keeper position in both halves.
WITH keepers AS (
    SELECT match_id, team_id, max(gk_avg_x) FILTER (game_section = 'firstHalf') AS first_gk_x,
        max(gk_avg_x) FILTER (game_section = 'secondHalf') AS second_gk_x
    FROM attack_directions GROUP BY ALL
)
SELECT keepers.*, pitch_x / 2 - abs(first_gk_x) AS first_gk_x_norm, pitch_x / 2 - abs(second_gk_x) AS second_gk_x_norm,
    (first_gk_x < 0) <> (second_gk_x < 0) AS switched
FROM keepers JOIN match_info USING (match_id)

-- The mean extent of each club's outfield in live play.
WITH members AS (
    SELECT match_id, game_section, team_id, has_possession, frame_id, unnest(players[2:]) AS p
    FROM silver_positions WHERE play_state = 'active' AND team_id <> 'BALL'
),
shapes AS (
    SELECT match_id, game_section, team_id, has_possession, frame_id, avg(p.x_norm) AS height,
        max(p.x_norm) - min(p.x_norm) AS length, max(p.y_norm) - min(p.y_norm) AS width
    FROM members WHERE p.x_norm IS NOT NULL AND p.y_norm IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT match_id, game_section, team_id, has_possession, count(*) AS n_frames,
    avg(height) AS avg_height, avg(length) AS avg_length, avg(width) AS avg_width
FROM shapes GROUP BY ALL

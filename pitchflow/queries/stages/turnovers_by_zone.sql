-- Lost stages (s), the stage after each (n), and the losing team's later stages (r).
WITH losses AS (
    SELECT s.match_id, s.game_section, s.stage_id, s.team_id, s.possession_zone,
        min(r.start_frame - n.start_frame) AS delay
    FROM gold_possession_zones s
    JOIN gold_possession_zones n ON n.match_id = s.match_id AND n.game_section = s.game_section
        AND n.stage_id = s.stage_id + 1 AND n.team_id <> s.team_id
    LEFT JOIN gold_possession_zones r ON r.match_id = s.match_id AND r.game_section = s.game_section
        AND r.stage_id > s.stage_id AND r.team_id = s.team_id
    GROUP BY ALL
)
SELECT team_id, possession_zone, count(*) AS n_losses, count(delay) AS n_regained,
    count(*) FILTER (delay <= 125) AS n_quick_regains, avg(delay) / 25 AS avg_delay_sec
FROM losses GROUP BY ALL

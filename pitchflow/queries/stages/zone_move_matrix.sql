-- What follows each team's stages in each zone.
WITH moves AS (
    SELECT s.team_id, s.possession_zone AS from_zone, s.duration_sec,
        CASE WHEN n.team_id = s.team_id THEN n.possession_zone WHEN n.team_id <> s.team_id THEN 'lost' ELSE 'end' END
            AS outcome
    FROM gold_possession_zones s
    LEFT JOIN gold_possession_zones n
        ON n.match_id = s.match_id AND n.game_section = s.game_section AND n.stage_id = s.stage_id + 1
)
SELECT team_id, from_zone, outcome, count(*) AS n_stages,
    count(*) / sum(count(*)) OVER (PARTITION BY team_id, from_zone) AS "share", avg(duration_sec) AS avg_duration_sec
FROM moves GROUP BY team_id, from_zone, outcome

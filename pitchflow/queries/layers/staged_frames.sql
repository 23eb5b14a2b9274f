-- The holder's silver rows, each with the number of its stage and possession.
WITH marked AS (
    SELECT *, team_id IS DISTINCT FROM lag(team_id) OVER w AS new_team,
        possession_zone IS DISTINCT FROM lag(possession_zone) OVER w AS new_zone
    FROM silver_positions WHERE has_possession
    WINDOW w AS (PARTITION BY match_id, game_section ORDER BY frame_id)
)
SELECT *, count(*) FILTER (new_team) OVER w AS possession_id,
    (count(*) FILTER (new_team OR new_zone) OVER w)::INT AS stage_id, count(*) OVER w AS elapsed
FROM marked WINDOW w AS (PARTITION BY match_id, game_section ORDER BY frame_id)

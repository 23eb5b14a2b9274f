-- Each team's ten most widespread triples of consecutive zones.
WITH triples AS (
    SELECT *, zone_id || '>' || lead(zone_id) OVER w || '>' || lead(zone_id, 2) OVER w AS "pattern"
    FROM gold_possession_zones JOIN zones ON zone_label = possession_zone
    WINDOW w AS (PARTITION BY match_id, game_section, possession_id ORDER BY stage_id)
),
counts AS (
    SELECT team_id, "pattern", count(DISTINCT (match_id, game_section, possession_id)) AS n_possessions,
        count(*) AS n_occurrences
    FROM triples WHERE "pattern" IS NOT NULL GROUP BY ALL
)
SELECT team_id,
    row_number() OVER (PARTITION BY team_id ORDER BY n_possessions DESC, n_occurrences DESC, "pattern")::INT AS place,
    "pattern", n_possessions, n_occurrences
FROM counts QUALIFY place <= 10

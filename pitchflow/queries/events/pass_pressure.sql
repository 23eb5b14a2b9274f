-- The distances from each tracked passer (t) to the opponents (o) in that frame.
WITH located AS (SELECT DISTINCT * FROM raw_positions WHERE x IS NOT NULL AND y IS NOT NULL),
gaps AS (
    SELECT p.event_id, p.play_context, p.match_id, p.frame_id, p.player, p.evaluation, o.person_id,
        round(sqrt((o.x - t.x) ^ 2 + (o.y - t.y) ^ 2), 2) AS gap
    FROM framed_plays p
    JOIN located t ON t.match_id = p.match_id AND t.frame_id = p.frame_id AND t.person_id = p.player
    LEFT JOIN located o ON o.match_id = p.match_id AND o.frame_id = p.frame_id
        AND o.team_id NOT IN ('BALL', 'referee') AND o.team_id <> t.team_id
)
SELECT * EXCLUDE (person_id, gap), first(person_id ORDER BY gap, person_id) AS nearest_opponent,
    min(gap) AS nearest_distance, count(*) FILTER (gap <= 5) AS n_within_5m
FROM gaps GROUP BY ALL

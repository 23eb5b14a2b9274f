-- Everyone in a frame, ranked by distance to the ball.
WITH located AS (SELECT DISTINCT * FROM raw_positions WHERE x IS NOT NULL AND y IS NOT NULL),
measured AS (
    SELECT match_id, frame_id, p.team_id, p.person_id,
        round(sqrt((p.x - b.x) ^ 2 + (p.y - b.y) ^ 2), 2) AS ball_distance
    FROM located p JOIN located b USING (match_id, frame_id)
    WHERE p.team_id <> 'BALL' AND b.team_id = 'BALL'
)
SELECT *, row_number() OVER (PARTITION BY match_id, frame_id ORDER BY ball_distance, person_id)::INT AS distance_rank
FROM measured

-- The distinct positions, overlaid with a straight line through each gap of at most 25 frames.
WITH once AS (SELECT DISTINCT * FROM raw_positions),
ends AS (
    SELECT *, lead(frame_id) OVER track - frame_id AS span, lead(x) OVER track AS to_x, lead(y) OVER track AS to_y
    FROM once WHERE x IS NOT NULL AND y IS NOT NULL
    WINDOW track AS (PARTITION BY match_id, game_section, person_id ORDER BY frame_id)
),
bridge AS (
    SELECT frame_id + step AS frame_id, match_id, game_section, team_id, person_id, ball_possession, ball_status,
        "timestamp" + to_milliseconds(40 * step) AS "timestamp",
        round((round(100 * x) * (span - step) + round(100 * to_x) * step) / span) / 100 AS x,
        round((round(100 * y) * (span - step) + round(100 * to_y) * step) / span) / 100 AS y
    FROM (SELECT *, unnest(range(1, span)) AS step FROM ends WHERE span <= 26)
)
SELECT frame_id, match_id, game_section, team_id, person_id, coalesce(o."timestamp", b."timestamp") AS "timestamp",
    coalesce(b.x, o.x) AS x, coalesce(b.y, o.y) AS y, z, speed, distance, acceleration, m_flag,
    if(o."timestamp" IS NULL, b.ball_possession, o.ball_possession) AS ball_possession,
    if(o."timestamp" IS NULL, b.ball_status, o.ball_status) AS ball_status,
    CASE WHEN o."timestamp" IS NULL THEN 'inserted' WHEN b.x IS NOT NULL THEN 'filled'
         WHEN o.x + o.y IS NOT NULL THEN 'kept' ELSE 'unrepaired' END AS repair
FROM once o FULL JOIN bridge b USING (frame_id, match_id, game_section, team_id, person_id)

-- Every entry of every complete tracking line, with its origin.
WITH lines AS (SELECT line_id, try_cast(json_text AS JSON) AS line FROM tracking_lines),
entries AS (
    SELECT line_id, line ->> 'n' AS n, unnest(line -> '$.frames[*]') AS entry,
        generate_subscripts(json_extract(line, '$.frames[*]'), 1) AS entry_no
    FROM lines
)
SELECT try_cast(n AS BIGINT) AS frame_id,
    entry ->> '$.FrameSet.MatchId' AS match_id,
    entry ->> '$.FrameSet.GameSection' AS game_section,
    entry ->> '$.FrameSet.TeamId' AS team_id,
    entry ->> '$.FrameSet.PersonId' AS person_id,
    try_cast(entry ->> '$.Frame.T' AS TIMESTAMPTZ) AS "timestamp",
    try_cast(entry ->> '$.Frame.X' AS DOUBLE) AS x,
    try_cast(entry ->> '$.Frame.Y' AS DOUBLE) AS y,
    try_cast(entry ->> '$.Frame.Z' AS DOUBLE) AS z,
    try_cast(entry ->> '$.Frame.S' AS DOUBLE) AS speed,
    try_cast(entry ->> '$.Frame.D' AS DOUBLE) AS distance,
    try_cast(entry ->> '$.Frame.A' AS DOUBLE) AS acceleration,
    try_cast(entry ->> '$.Frame.M' AS INT) AS m_flag,
    try_cast(entry ->> '$.Frame.BallPossession' AS INT) AS ball_possession,
    try_cast(entry ->> '$.Frame.BallStatus' AS INT) AS ball_status,
    line_id, entry_no
FROM entries

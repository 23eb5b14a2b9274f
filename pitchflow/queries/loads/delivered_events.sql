-- Every complete event element, with its origin.
WITH parts AS (
    SELECT file_id, element_no, first(a) FILTER (tag_no = 1) AS a,
        max(tag) FILTER (depth = 1 AND tag <> 'DrinksBreak') AS event_type
    FROM xml_tags WHERE of_event GROUP BY ALL
)
SELECT try_cast(a['EventId'] AS BIGINT) AS event_id, a['MatchId'] AS match_id,
    try_cast(a['EventTime'] AS TIMESTAMPTZ) AS event_time,
    try_cast(a['X-Position'] AS DOUBLE) AS x_position, try_cast(a['Y-Position'] AS DOUBLE) AS y_position,
    try_cast(a['X-Source-Position'] AS DOUBLE) AS x_source_position,
    try_cast(a['Y-Source-Position'] AS DOUBLE) AS y_source_position,
    try_cast(a['X-PositionFromTracking'] AS DOUBLE) AS x_position_from_tracking,
    try_cast(a['Y-PositionFromTracking'] AS DOUBLE) AS y_position_from_tracking,
    try_cast(a['StartFrame'] AS BIGINT) AS start_frame, try_cast(a['EndFrame'] AS BIGINT) AS end_frame,
    try_cast(a['CalculatedFrame'] AS BIGINT) AS calculated_frame,
    try_cast(a['CalculatedTimestamp'] AS TIMESTAMPTZ) AS calculated_timestamp,
    event_type, file_id, element_no
FROM parts

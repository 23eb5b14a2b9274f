-- The latest delivered positions, and the stored ones that they do not replace.
WITH stored AS (SELECT DISTINCT * FROM raw_positions),
changes AS (SELECT * EXCLUDE (line_id) FROM stream_load_tracking)
SELECT *, 'kept' AS "action" FROM stored ANTI JOIN changes USING (match_id, frame_id, person_id)
UNION ALL
SELECT *, 'updated' FROM changes SEMI JOIN stored USING (match_id, frame_id, person_id)
UNION ALL
SELECT *, 'inserted' FROM changes ANTI JOIN stored USING (match_id, frame_id, person_id)

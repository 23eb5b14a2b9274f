-- The stored events, and the latest version of each delivered event that is not among them.
SELECT DISTINCT * EXCLUDE (detail), false AS is_new FROM typed_events
UNION ALL
SELECT * EXCLUDE (file_id, element_no), true
FROM delivered_events ANTI JOIN match_events USING (event_id)
WHERE event_id IS NOT NULL AND match_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_id DESC, element_no DESC) = 1

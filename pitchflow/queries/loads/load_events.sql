-- Every delivered event.
SELECT * EXCLUDE (file_id, element_no) FROM delivered_events

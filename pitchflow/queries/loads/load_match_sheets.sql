-- Every delivered match.
SELECT * EXCLUDE (file_id) FROM delivered_matches

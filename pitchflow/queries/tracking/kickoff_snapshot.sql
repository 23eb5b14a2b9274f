-- All rows of the first three frames of each half.
SELECT *, CASE team_id WHEN 'BALL' THEN 'ball' WHEN 'referee' THEN 'referee' ELSE 'player' END AS kind
FROM raw_positions
WHERE frame_id BETWEEN 10000 AND 10002 OR frame_id BETWEEN 100000 AND 100002

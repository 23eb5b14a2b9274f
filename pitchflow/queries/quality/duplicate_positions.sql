-- Position keys with more than one row.
SELECT match_id, frame_id, person_id, count(*) AS n_rows FROM raw_positions GROUP BY ALL HAVING count(*) > 1

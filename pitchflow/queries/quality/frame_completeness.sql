-- The range and the entity counts of each half's kept frames.
WITH frames AS (SELECT match_id, game_section, frame_id, count(*) AS n FROM track_steps WHERE continued GROUP BY ALL)
SELECT match_id, game_section, sum(n)::BIGINT AS n_rows, count(*) AS n_frames,
    min(frame_id) AS min_frame, max(frame_id) AS max_frame,
    max(frame_id) - min(frame_id) + 1 - count(*) AS missing_frames,
    min(n) AS min_entities, max(n) AS max_entities, count(DISTINCT n) AS distinct_entity_counts
FROM frames GROUP BY ALL

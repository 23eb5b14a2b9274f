-- The sequences of the distinct plays.
WITH marked AS (
    SELECT *, team <> lag(team) OVER (PARTITION BY match_id ORDER BY event_time, event_id, play_context) AS changed
    FROM stream_load_plays WHERE team IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY match_id ORDER BY event_time, event_id, play_context)
        AS possession_seq
    FROM marked
)
SELECT match_id, possession_seq, team, count(*) AS n_plays,
    count(*) FILTER (evaluation = 'successfullyCompleted') AS successful,
    count(*) FILTER (evaluation = 'unsuccessful') AS unsuccessful,
    min(event_time) AS seq_start, max(event_time) AS seq_end
FROM numbered GROUP BY ALL

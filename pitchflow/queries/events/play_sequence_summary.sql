-- One row per sequence of plays.
SELECT match_id, possession_seq, team, count(*) AS n_plays,
    count(*) FILTER (evaluation = 'successfullyCompleted') AS successful,
    count(*) FILTER (evaluation = 'unsuccessful') AS unsuccessful,
    min(event_time) AS seq_start, max(event_time) AS seq_end
FROM play_sequences GROUP BY ALL

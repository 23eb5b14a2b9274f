-- Each play with a team, and the number of team changes up to it.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY event_time, event_id, play_context) AS n
    FROM extract_plays WHERE team IS NOT NULL
),
marked AS (
    SELECT *, lag(team) OVER w AS prev_team, coalesce(lag(team) OVER w <> team, false)::INT AS is_change
    FROM numbered WINDOW w AS (PARTITION BY match_id ORDER BY n)
)
SELECT * EXCLUDE (n), (sum(is_change) OVER w)::BIGINT AS possession_seq,
    match_id || '_P' || sum(is_change) OVER w AS possession_id
FROM marked WINDOW w AS (PARTITION BY match_id ORDER BY n)

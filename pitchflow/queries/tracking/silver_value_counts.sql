-- Each match's silver rows by the value of four columns.
WITH cells AS (
    SELECT match_id,
        unnest(['team_id', 'play_state', 'has_possession', 'possession_zone']) AS column_name,
        unnest([team_id, play_state, has_possession::VARCHAR, possession_zone]) AS column_value
    FROM silver_positions
)
SELECT *, count(*) AS n_rows FROM cells GROUP BY ALL

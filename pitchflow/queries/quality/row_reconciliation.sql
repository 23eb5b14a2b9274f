-- Each match's row counts in the raw table, in bronze and in silver.
WITH tallies AS (
    SELECT match_id, 1 AS "raw" FROM raw_positions
    UNION ALL BY NAME SELECT match_id, 1 AS once, continued FROM track_steps
    UNION ALL BY NAME SELECT match_id, team_id FROM bronze_positions
    UNION ALL BY NAME SELECT match_id, len(players) AS entries FROM silver_positions
),
totals AS (
    SELECT match_id, count("raw") AS raw_rows, count("raw") - count(once) AS repeated_rows,
        count(*) FILTER (NOT continued) AS no_previous_rows, count(team_id) AS bronze_rows,
        count(*) FILTER (team_id = 'referee') AS referee_rows, count(entries) AS silver_rows,
        coalesce(sum(entries), 0)::BIGINT AS silver_entries
    FROM tallies GROUP BY ALL
)
SELECT *, bronze_rows = raw_rows - repeated_rows - no_previous_rows AND silver_entries = bronze_rows - referee_rows
    AS balanced
FROM totals

-- Positions per match and per team.
SELECT 'match_id' AS column_name, match_id AS column_value, count(*) AS n_rows FROM raw_positions GROUP BY ALL
UNION ALL
SELECT 'team_id', team_id, count(*) FROM raw_positions GROUP BY ALL

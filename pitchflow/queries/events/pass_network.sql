-- Completed plays from each player to each team-mate.
SELECT team, player, recipient, count(*) AS n_plays, count(DISTINCT match_id) AS n_matches,
    count(*) / sum(count(*)) OVER (PARTITION BY team, player) AS "share",
    avg(sqrt((x_position - x_source_position) ^ 2 + (y_position - y_source_position) ^ 2)) AS avg_length
FROM (SELECT DISTINCT * FROM extract_plays)
WHERE evaluation = 'successfullyCompleted' AND team IS NOT NULL AND player <> recipient
GROUP BY team, player, recipient
